-- All pairs of one applicant's evaluations, tested for overlap.
WITH periods AS (
  SELECT e.eval_id, a.applicant_id, e.eval_start_time AS s, e.eval_by_time AS t
  FROM evaluation e JOIN application a ON a.app_id = e.application_id
  WHERE e.status_id IN (9001, 9002) AND e.eval_start_time < e.eval_by_time)
SELECT x.eval_id AS eval_id_1, y.eval_id AS eval_id_2, x.applicant_id, greatest(x.s, y.s) AS overlap_from, least(x.t, y.t) AS overlap_until
FROM periods x JOIN periods y ON x.applicant_id = y.applicant_id AND x.eval_id < y.eval_id AND x.s < y.t AND y.s < x.t
