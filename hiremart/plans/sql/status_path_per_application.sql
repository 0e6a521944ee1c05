-- Steps moved to per application, ordered by date, from and to step; exact repeats once, undated rows out.
WITH d AS (SELECT DISTINCT * FROM application_state_history WHERE state_change_date IS NOT NULL)
SELECT app_id, list(to_step ORDER BY state_change_date, from_step, to_step) AS steps, count(*) AS transitions,
       min(state_change_date) AS first_change, max(state_change_date) AS last_change
FROM d GROUP BY app_id
