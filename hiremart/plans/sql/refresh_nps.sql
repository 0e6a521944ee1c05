-- Survey mart rows: evaluations of applications under active, non-confidential requisitions.
SELECT e.eval_id, a.opening_id AS rid, a.app_id AS apl_id,
       coalesce(s.status_name, '') AS associated_step, CAST(coalesce(e.applicant_nps, 0) AS BIGINT) AS nps,
       coalesce(e.applicant_nps > 0, false) AS filled,
       CASE WHEN e.applicant_nps > 0 THEN CAST(e.eval_by_time AS DATE) END AS submitted_on
FROM evaluation e
JOIN application a ON a.app_id = e.application_id
JOIN opening o ON o.opening_id = a.opening_id
JOIN step_status s ON s.status_id = e.associated_step_id
WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE
