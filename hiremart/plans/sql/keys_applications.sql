-- Applications of active (3, 4, 5) requisitions whose confidential flag is false.
SELECT DISTINCT a.app_id AS apl_id
FROM application a JOIN opening o ON o.opening_id = a.opening_id
WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE
