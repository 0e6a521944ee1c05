-- Child rows with a non-NULL reference and those matching no parent row, per reference.
SELECT 'application.opening_id' AS reference, count(c.opening_id) AS non_null_rows,
       count(*) FILTER (WHERE c.opening_id IS NOT NULL AND c.opening_id NOT IN (SELECT opening_id FROM opening)) AS dangling_rows
FROM application c
UNION ALL SELECT 'application.source_id', count(source_id),
       count(*) FILTER (WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_set = 'applicant_source'))
FROM application
UNION ALL SELECT 'application.step_id', count(step_id),
       count(*) FILTER (WHERE step_id IS NOT NULL AND step_id NOT IN (SELECT status_id FROM step_status))
FROM application
UNION ALL SELECT 'evaluation.associated_step_id', count(associated_step_id),
       count(*) FILTER (WHERE associated_step_id IS NOT NULL AND associated_step_id NOT IN (SELECT status_id FROM step_status))
FROM evaluation
UNION ALL SELECT 'application_exit.from_step', count(from_step),
       count(*) FILTER (WHERE from_step IS NOT NULL AND from_step NOT IN (SELECT status_id FROM step_status))
FROM application_exit
UNION ALL SELECT 'evaluation.application_id', count(application_id),
       count(*) FILTER (WHERE application_id IS NOT NULL AND application_id NOT IN (SELECT app_id FROM application))
FROM evaluation
UNION ALL SELECT 'application_exit.application_id', count(application_id),
       count(*) FILTER (WHERE application_id IS NOT NULL AND application_id NOT IN (SELECT app_id FROM application))
FROM application_exit
UNION ALL SELECT 'req_positions.req_id', count(req_id),
       count(*) FILTER (WHERE req_id IS NOT NULL AND req_id NOT IN (SELECT opening_id FROM opening))
FROM req_positions
UNION ALL SELECT 'req_positions.location_id', count(location_id),
       count(*) FILTER (WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM office_location))
FROM req_positions
UNION ALL SELECT 'opening.hiring_manager_emp_id', count(hiring_manager_emp_id),
       count(*) FILTER (WHERE hiring_manager_emp_id IS NOT NULL AND hiring_manager_emp_id NOT IN (SELECT employee_id FROM employee))
FROM opening
UNION ALL SELECT 'opening.coordinator_employee_id', count(coordinator_employee_id),
       count(*) FILTER (WHERE coordinator_employee_id IS NOT NULL AND coordinator_employee_id NOT IN (SELECT employee_id FROM employee))
FROM opening
UNION ALL SELECT 'opening.bu_id', count(bu_id),
       count(*) FILTER (WHERE bu_id IS NOT NULL AND bu_id NOT IN (SELECT code_id FROM lookup_codes WHERE code_set = 'business_unit'))
FROM opening
