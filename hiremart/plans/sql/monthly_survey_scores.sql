-- Filled survey answers per month of submission with promoter, passive and detractor counts and NPS.
WITH m AS (
  SELECT e.applicant_nps AS nps, CAST(e.eval_by_time AS DATE) AS submitted_on
  FROM evaluation e JOIN application a ON a.app_id = e.application_id
  JOIN opening o ON o.opening_id = a.opening_id
  JOIN step_status s ON s.status_id = e.associated_step_id
  WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE AND e.applicant_nps > 0)
SELECT CAST(date_trunc('month', submitted_on) AS DATE) AS month, count(*) AS respondents,
       count(*) FILTER (WHERE nps IN (9, 10)) AS promoters, count(*) FILTER (WHERE nps IN (7, 8)) AS passives,
       count(*) FILTER (WHERE nps BETWEEN 1 AND 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE nps IN (9, 10)) - count(*) FILTER (WHERE nps BETWEEN 1 AND 6)) / count(*) AS nps_score
FROM m GROUP BY 1
