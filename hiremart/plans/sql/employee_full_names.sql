-- First name, one space, last name; NULL parts empty.
SELECT employee_id, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name
FROM employee
