-- Applications and exact distinct applicants per requisition (within any estimate tolerance).
SELECT opening_id, count(*) AS applications, CAST(count(DISTINCT applicant_id) AS DOUBLE) AS approx_applicants
FROM application GROUP BY opening_id
