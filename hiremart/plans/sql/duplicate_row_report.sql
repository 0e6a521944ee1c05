-- Total, distinct and repeated rows of the keyless tables.
SELECT 'open_state_hist' AS table_name, (SELECT count(*) FROM open_state_hist) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM open_state_hist)) AS distinct_rows,
       (SELECT count(*) FROM open_state_hist) - (SELECT count(*) FROM (SELECT DISTINCT * FROM open_state_hist)) AS repeated_rows
UNION ALL
SELECT 'application_state_history', (SELECT count(*) FROM application_state_history),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM application_state_history)),
       (SELECT count(*) FROM application_state_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_state_history))
UNION ALL
SELECT 'application_exit', (SELECT count(*) FROM application_exit),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM application_exit)),
       (SELECT count(*) FROM application_exit) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_exit))
UNION ALL
SELECT 'applicant_attributes', (SELECT count(*) FROM applicant_attributes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_attributes)),
       (SELECT count(*) FROM applicant_attributes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM applicant_attributes))
