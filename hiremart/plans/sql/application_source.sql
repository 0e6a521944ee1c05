-- Source and source category names per application.
SELECT a.app_id, s.code_name AS src, c.code_name AS src_cat
FROM application a
JOIN lookup_codes s ON s.code_set = 'applicant_source' AND s.code_id = a.source_id
JOIN lookup_codes c ON c.code_set = 'applicant_source_category' AND c.code_id = s.parent_code_id
