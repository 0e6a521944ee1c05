-- In-scope application keys ranked ascending, in batches of 500.
WITH k AS (SELECT DISTINCT a.app_id AS apl_id
           FROM application a JOIN opening o ON o.opening_id = a.opening_id
           WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE),
     r AS (SELECT apl_id, row_number() OVER (ORDER BY apl_id) AS key_rank FROM k)
SELECT apl_id, key_rank, (key_rank - 1) // 500 AS batch_id FROM r
