-- Pairs of steps joined by a path of observed transitions, with the fewest hops.
WITH RECURSIVE e AS (SELECT DISTINCT from_step, to_step FROM application_state_history),
n AS (SELECT count(*) AS steps FROM (SELECT from_step AS s FROM e UNION SELECT to_step FROM e)),
r(from_step, to_step, hops) AS (
  SELECT from_step, to_step, 1 FROM e
  UNION
  SELECT r.from_step, e.to_step, r.hops + 1 FROM r JOIN e ON e.from_step = r.to_step
  WHERE r.hops < (SELECT steps FROM n))
SELECT from_step, to_step, CAST(min(hops) AS INTEGER) AS min_hops FROM r GROUP BY 1, 2
