-- Earliest start of a scheduled (9001) or completed (9002) evaluation per application.
SELECT application_id, min(eval_start_time) AS first_eval_start
FROM evaluation
WHERE application_id IS NOT NULL AND status_id IN (9001, 9002) AND eval_start_time IS NOT NULL
GROUP BY application_id
