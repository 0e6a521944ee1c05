-- Latest evaluation deadline per application over all statuses.
SELECT application_id, max(eval_by_time) AS last_eval_by
FROM evaluation
WHERE application_id IS NOT NULL
GROUP BY application_id
