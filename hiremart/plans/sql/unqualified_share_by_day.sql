-- For each day with a qualification: who was still watched, who qualified, and the product of the shares that did not.
WITH moved AS (
  SELECT app_id, min(state_change_date) AS moved_at FROM application_state_history
  WHERE from_step = 701 AND to_step = 702 AND state_change_date <= TIMESTAMP '2026-07-01' GROUP BY 1),
watched AS (
  SELECT a.created_date, m.moved_at,
         coalesce(m.moved_at, CASE WHEN a.status_id = 11 THEN TIMESTAMP '2026-07-01'
                             ELSE least(TIMESTAMP '2026-07-01', coalesce(a.last_status_change_date, a.created_date)) END) AS until
  FROM application a JOIN opening o ON o.opening_id = a.opening_id LEFT JOIN moved m ON m.app_id = a.app_id
  WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE AND a.created_date <= TIMESTAMP '2026-07-01'),
days AS (SELECT greatest(0, CAST(floor((epoch_us(until) - epoch_us(created_date)) / 86400000000) AS BIGINT)) AS day, moved_at FROM watched),
steps AS (
  SELECT q.day, (SELECT count(*) FROM days d WHERE d.day >= q.day) AS at_risk, q.n AS qualified
  FROM (SELECT day, count(*) AS n FROM days WHERE moved_at IS NOT NULL GROUP BY day) q)
SELECT s.day, s.at_risk, s.qualified, (SELECT product(1 - p.qualified / p.at_risk) FROM steps p WHERE p.day <= s.day) AS unqualified_share
FROM steps s
