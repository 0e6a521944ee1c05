-- Classification of each application's JSON metadata and its lastStepReached number.
WITH p AS (
  SELECT app_id, app_meta_data AS t,
         CASE WHEN json_valid(app_meta_data) THEN CASE WHEN json_type(app_meta_data) = 'OBJECT'
              THEN json_keys(app_meta_data) END END AS ks,
         CASE WHEN json_valid(app_meta_data) THEN CASE WHEN json_type(app_meta_data) = 'OBJECT'
              THEN json_extract(app_meta_data, '$.*') END END AS vs
  FROM application),
v AS (
  SELECT app_id, t, ks,
         CASE WHEN list_contains(ks, 'lastStepReached')
              THEN vs[len(ks) + 1 - list_position(list_reverse(ks), 'lastStepReached')] END AS raw
  FROM p),
s AS (
  SELECT app_id, raw,
         CASE WHEN t IS NULL THEN 'null' WHEN ks IS NULL THEN 'malformed'
              WHEN NOT list_contains(ks, 'lastStepReached') THEN 'no_field'
              WHEN json_type(raw) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'ok' ELSE 'not_number' END AS meta_status
  FROM v)
SELECT app_id, meta_status,
       CASE WHEN meta_status = 'ok' THEN CAST(round(CAST(raw AS DECIMAL(38, 6))) AS BIGINT) END AS last_step_reached
FROM s
