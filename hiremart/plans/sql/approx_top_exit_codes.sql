-- Trimmed, upper-cased exit codes holding at least 1% of the exit rows that have a code, exact counts.
WITH c AS (SELECT nullif(upper(trim(exit_code)), '') AS code FROM application_exit),
n AS (SELECT code, count(*) AS approx_rows FROM c WHERE code IS NOT NULL GROUP BY code)
SELECT code, approx_rows FROM n WHERE approx_rows >= 0.01 * (SELECT sum(approx_rows) FROM n)
