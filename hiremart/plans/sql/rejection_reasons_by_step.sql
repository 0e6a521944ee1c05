-- Distinct rejected applications per exit step and trimmed, lower-cased reason.
SELECT x.from_step, nullif(lower(trim(x.exit_reason_category)), '') AS reason,
       count(DISTINCT x.application_id) AS rejected_applications
FROM application_exit x
JOIN application a ON a.app_id = x.application_id
JOIN opening o ON o.opening_id = a.opening_id
WHERE a.status_id = 13 AND o.confidential IS FALSE
GROUP BY 1, 2
