-- Applicants who applied to at least two different requisitions.
SELECT applicant_id, count(*) AS applications, count(DISTINCT opening_id) AS openings,
       min(created_date) AS first_applied, max(created_date) AS last_applied
FROM application GROUP BY applicant_id HAVING count(DISTINCT opening_id) >= 2
