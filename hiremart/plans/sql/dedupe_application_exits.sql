-- One exit row per application: the greatest by (from_step, exit_code, reason), NULL lowest.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY application_id
           ORDER BY from_step DESC NULLS LAST, exit_code DESC NULLS LAST,
                    exit_reason_category DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY application_id) AS exit_rows
  FROM application_exit)
SELECT application_id, from_step, exit_code, exit_reason_category, exit_rows
FROM ranked WHERE rn = 1
