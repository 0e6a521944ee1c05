-- Expected hires of running applications by the hire rate of their step, and positions left open.
WITH reached AS (
  SELECT app_id, 701 AS step FROM application
  UNION SELECT app_id, step_id FROM application WHERE step_id IS NOT NULL
  UNION SELECT app_id, from_step FROM application_state_history
  UNION SELECT app_id, to_step FROM application_state_history),
rates AS (
  SELECT r.step, avg(CASE WHEN a.status_id = 12 THEN 1.0 ELSE 0.0 END) AS rate
  FROM reached r JOIN application a USING (app_id) WHERE a.status_id <> 11 GROUP BY r.step),
running AS (
  SELECT a.opening_id, coalesce(r.rate, (SELECT rate FROM rates WHERE step = 701), 0) AS rate
  FROM application a LEFT JOIN rates r ON r.step = a.step_id WHERE a.status_id = 11)
SELECT opening_id, open_positions, in_progress, expected_hires, greatest(open_positions - expected_hires, 0) AS shortfall
FROM (SELECT o.opening_id,
             (SELECT count(*) FROM req_positions p
              WHERE p.req_id = o.opening_id AND p.application_id IS NULL AND p.archival_reason IS NULL) AS open_positions,
             (SELECT count(*) FROM running r WHERE r.opening_id = o.opening_id) AS in_progress,
             (SELECT coalesce(sum(rate), 0) FROM running r WHERE r.opening_id = o.opening_id) AS expected_hires
      FROM opening o WHERE o.status_id IN (3, 4, 5))
