-- Evaluations of applications of active, non-confidential requisitions.
SELECT DISTINCT e.eval_id
FROM evaluation e JOIN application a ON a.app_id = e.application_id
JOIN opening o ON o.opening_id = a.opening_id
WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE
