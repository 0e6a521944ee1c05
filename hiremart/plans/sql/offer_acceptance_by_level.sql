-- Offers released and accepted per job level name, all applications.
SELECT jl.code_name AS jl_name, count(*) AS offers, count(a.offer_acceptance_date) AS accepted,
       count(a.offer_acceptance_date)::DOUBLE / count(*) AS acceptance_rate
FROM application a
LEFT JOIN opening o ON o.opening_id = a.opening_id
LEFT JOIN lookup_codes jl ON jl.code_set = 'job_level' AND jl.code_id = o.jl_id
WHERE a.offer_released_date IS NOT NULL
GROUP BY 1
