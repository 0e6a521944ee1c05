-- Top 20 hiring managers by in-scope applications, ties by smaller employee id.
WITH c AS (
  SELECT e.employee_id, coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS hm_name,
         count(DISTINCT a.opening_id) AS openings, count(*) AS applications
  FROM application a JOIN opening o ON o.opening_id = a.opening_id
  JOIN employee e ON e.employee_id = o.hiring_manager_emp_id
  WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE
  GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY applications DESC, employee_id) AS INTEGER) AS rank, * FROM c)
SELECT rank, employee_id, hm_name, openings, applications FROM r WHERE rank <= 20
