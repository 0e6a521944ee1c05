-- Application step and last change merged with the latest history change; history wins when present.
WITH e1 AS (SELECT app_id, step_id AS current_step, last_status_change_date AS last_change FROM application),
     e2 AS (SELECT app_id, max(state_change_date) AS last_change FROM application_state_history GROUP BY app_id)
SELECT coalesce(e1.app_id, e2.app_id) AS app_id, e1.current_step,
       CASE WHEN e2.app_id IS NOT NULL THEN e2.last_change ELSE e1.last_change END AS last_change
FROM e1 FULL OUTER JOIN e2 ON e1.app_id = e2.app_id
WHERE coalesce(e1.app_id, e2.app_id) IS NOT NULL
