-- Distinct positions each known application fills, ascending.
SELECT a.app_id, list_sort(list_distinct(list(rp.pos_no))) AS pos_nos,
       CAST(count(DISTINCT rp.pos_no) AS BIGINT) AS position_count
FROM application a JOIN req_positions rp ON rp.application_id = a.app_id
GROUP BY a.app_id
