-- Rejected (13) applications of requisitions whose confidential flag is false, any status.
SELECT DISTINCT a.app_id AS apl_id
FROM application a JOIN opening o ON o.opening_id = a.opening_id
WHERE a.status_id = 13 AND o.confidential IS FALSE
