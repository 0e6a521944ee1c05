-- Every earlier status change of the requisition beside each evaluation, of which the last one counts.
WITH ranked AS (
  SELECT e.eval_id, a.opening_id, h.status_id, h.state_enter_date,
         row_number() OVER (PARTITION BY e.eval_id ORDER BY h.state_enter_date DESC NULLS LAST, h.status_id DESC) AS place
  FROM (SELECT DISTINCT * FROM evaluation) e JOIN application a ON a.app_id = e.application_id
  LEFT JOIN open_state_hist h ON h.opening_id = a.opening_id AND h.position_id = 0 AND h.state_enter_date <= e.eval_start_time
  WHERE e.eval_start_time IS NOT NULL)
SELECT eval_id, opening_id, status_id AS status_at_start, state_enter_date AS status_since, coalesce(status_id IN (3, 4, 5), false) AS active
FROM ranked WHERE place = 1
