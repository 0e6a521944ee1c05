-- Per normalised latest gender ('unknown' when missing): applications, qualified, offered, hired.
WITH apps AS (SELECT a.* FROM application a JOIN opening o ON o.opening_id = a.opening_id
              WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE),
ranked AS (SELECT applicant_id, gender, row_number() OVER (PARTITION BY applicant_id
                  ORDER BY updated_at DESC, gender DESC NULLS LAST) AS rn FROM applicant_attributes),
g AS (SELECT applicant_id, gender FROM ranked WHERE rn = 1),
q AS (SELECT DISTINCT app_id FROM application_state_history WHERE from_step = 701 AND to_step = 702)
SELECT coalesce(nullif(lower(trim(g.gender)), ''), 'unknown') AS gender, count(*) AS applications,
       count(q.app_id) AS qualified, count(a.offer_released_date) AS offered,
       count(*) FILTER (WHERE a.status_id = 12) AS hired
FROM apps a LEFT JOIN g ON g.applicant_id = a.applicant_id LEFT JOIN q ON q.app_id = a.app_id
GROUP BY 1
