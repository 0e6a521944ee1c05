-- Per coordinator of active requisitions: requisitions, open positions and in-progress applications.
WITH r AS (SELECT opening_id, coordinator_employee_id AS employee_id FROM opening
           WHERE status_id IN (3, 4, 5) AND coordinator_employee_id IS NOT NULL),
p AS (SELECT req_id AS opening_id, count(*) AS n FROM req_positions WHERE archival_reason IS NULL GROUP BY 1),
a AS (SELECT opening_id, count(*) AS n FROM application WHERE status_id = 11 GROUP BY 1)
SELECT e.employee_id, coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS coordinator_name,
       count(*) AS requisitions, coalesce(sum(p.n), 0) AS open_positions, coalesce(sum(a.n), 0) AS in_progress_applications
FROM r JOIN employee e ON e.employee_id = r.employee_id
LEFT JOIN p ON p.opening_id = r.opening_id LEFT JOIN a ON a.opening_id = r.opening_id
GROUP BY 1, 2
