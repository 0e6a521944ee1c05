-- Milliseconds from the latest evaluation deadline to the offer release, floored at 0.
WITH b AS (SELECT application_id, max(eval_by_time) AS b FROM evaluation GROUP BY application_id)
SELECT a.app_id,
       coalesce(greatest((epoch_us(a.offer_released_date) - epoch_us(b.b) + 500) // 1000, 0), 0) AS tto
FROM application a JOIN b ON b.application_id = a.app_id
