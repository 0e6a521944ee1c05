-- Milliseconds from the first scheduled/completed evaluation start to each 701->702 transition; the largest.
WITH s AS (SELECT application_id, min(eval_start_time) AS s FROM evaluation
           WHERE status_id IN (9001, 9002) AND eval_start_time IS NOT NULL GROUP BY application_id)
SELECT a.app_id,
       max(coalesce(greatest((epoch_us(h.state_change_date) - epoch_us(s.s) + 500) // 1000, 0), 0)) AS tte
FROM application a
JOIN application_state_history h ON h.app_id = a.app_id
JOIN s ON s.application_id = a.app_id
WHERE h.from_step = 701 AND h.to_step = 702
GROUP BY a.app_id
