-- Rejection mart rows: one exit per rejected application (the greatest by step name, code, reason).
WITH fanned AS (
  SELECT a.opening_id AS rid, a.app_id AS apl_id, s.status_name AS from_step, x.exit_code AS rejection_code,
         x.exit_reason_category AS rejection_reason, CAST(a.last_status_change_date AS DATE) AS rejected_on
  FROM application a
  JOIN opening o ON o.opening_id = a.opening_id
  JOIN application_exit x ON x.application_id = a.app_id
  JOIN step_status s ON s.status_id = x.from_step
  WHERE a.status_id = 13 AND o.confidential IS FALSE),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY apl_id ORDER BY from_step DESC NULLS LAST,
                               rejection_code DESC NULLS LAST, rejection_reason DESC NULLS LAST) AS rn
  FROM fanned)
SELECT rid, apl_id, coalesce(from_step, '') AS from_step, coalesce(rejection_code, '') AS rejection_code,
       coalesce(rejection_reason, '') AS rejection_reason, rejected_on
FROM ranked WHERE rn = 1
