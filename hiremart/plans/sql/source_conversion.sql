-- Per sourcing category: in-scope applications, qualified, offered and hired.
WITH apps AS (SELECT a.* FROM application a JOIN opening o ON o.opening_id = a.opening_id
              WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE),
cats AS (SELECT s.code_id AS source_id, c.code_name AS src_cat FROM lookup_codes s
         JOIN lookup_codes c ON c.code_set = 'applicant_source_category' AND c.code_id = s.parent_code_id
         WHERE s.code_set = 'applicant_source'),
q AS (SELECT DISTINCT app_id FROM application_state_history WHERE from_step = 701 AND to_step = 702)
SELECT cats.src_cat, count(*) AS applications, count(q.app_id) AS qualified,
       count(a.offer_released_date) AS offered, count(*) FILTER (WHERE a.status_id = 12) AS hired
FROM apps a LEFT JOIN cats ON cats.source_id = a.source_id LEFT JOIN q ON q.app_id = a.app_id
GROUP BY cats.src_cat
