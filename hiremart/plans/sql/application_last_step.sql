-- Last value of the numeric lastStepReached field of a JSON object, rounded half away from zero, named.
WITH parsed AS (
  SELECT app_id,
         CASE WHEN json_valid(app_meta_data) AND json_type(app_meta_data) = 'OBJECT'
              THEN json_keys(app_meta_data) END AS ks,
         CASE WHEN json_valid(app_meta_data) AND json_type(app_meta_data) = 'OBJECT'
              THEN json_extract(app_meta_data, '$.*') END AS vs
  FROM application),
picked AS (
  SELECT app_id, vs[len(ks) + 1 - list_position(list_reverse(ks), 'lastStepReached')] AS raw
  FROM parsed WHERE list_contains(ks, 'lastStepReached')),
numbers AS (
  SELECT app_id, CAST(round(CAST(raw AS DECIMAL(38, 6))) AS BIGINT) AS last_step_id
  FROM picked WHERE json_type(raw) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
SELECT n.app_id, n.last_step_id, s.status_name AS last_step_name
FROM numbers n JOIN step_status s ON s.status_id = n.last_step_id
