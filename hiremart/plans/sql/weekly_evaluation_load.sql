-- Evaluations by the Monday of their start week, per status.
SELECT CAST(date_trunc('week', eval_start_time) AS DATE) AS week_start,
       count(*) FILTER (WHERE status_id = 9001) AS scheduled, count(*) FILTER (WHERE status_id = 9002) AS completed,
       count(*) FILTER (WHERE status_id = 9003) AS cancelled, count(*) AS total
FROM evaluation WHERE eval_start_time IS NOT NULL GROUP BY 1
