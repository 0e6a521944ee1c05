-- Per step: dated transitions entering it, those followed by another, and mean hours until then.
WITH d AS (SELECT DISTINCT app_id, state_change_date, from_step, to_step FROM application_state_history WHERE state_change_date IS NOT NULL),
s AS (SELECT to_step, state_change_date,
             lead(state_change_date) OVER (PARTITION BY app_id
                 ORDER BY state_change_date, from_step, to_step) AS left_at
      FROM d)
SELECT to_step AS step, count(*) AS entries, count(left_at) AS exits,
       avg(CASE WHEN left_at IS NOT NULL
                THEN greatest((epoch_us(left_at) - epoch_us(state_change_date) + 500) // 1000, 0) END) / 3600000.0 AS avg_hours
FROM s GROUP BY 1
