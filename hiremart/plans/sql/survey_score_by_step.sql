-- Survey response rate and net promoter score per associated step of the survey mart rows.
WITH m AS (
  SELECT coalesce(s.status_name, '') AS associated_step, coalesce(e.applicant_nps, 0) AS nps,
         coalesce(e.applicant_nps > 0, false) AS filled
  FROM evaluation e JOIN application a ON a.app_id = e.application_id
  JOIN opening o ON o.opening_id = a.opening_id
  JOIN step_status s ON s.status_id = e.associated_step_id
  WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE)
SELECT associated_step, count(*) AS evaluations, count(*) FILTER (WHERE filled) AS respondents,
       count(*) FILTER (WHERE nps IN (9, 10)) AS promoters, count(*) FILTER (WHERE nps BETWEEN 1 AND 6) AS detractors,
       (count(*) FILTER (WHERE filled))::DOUBLE / count(*) AS response_rate,
       CASE WHEN count(*) FILTER (WHERE filled) > 0 THEN 100.0 * (count(*) FILTER (WHERE nps IN (9, 10))
            - count(*) FILTER (WHERE nps BETWEEN 1 AND 6)) / count(*) FILTER (WHERE filled) END AS nps_score
FROM m GROUP BY associated_step
