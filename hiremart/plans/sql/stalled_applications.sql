-- In-progress applications whose last activity up to 2026-07-01 is more than 30 days before it.
WITH c AS (SELECT app_id, max(state_change_date) AS last_change FROM application_state_history
           WHERE state_change_date <= TIMESTAMP '2026-07-01 00:00:00' GROUP BY app_id),
a AS (SELECT a.app_id, a.opening_id,
             greatest(a.created_date,
                      CASE WHEN a.last_status_change_date <= TIMESTAMP '2026-07-01 00:00:00' THEN a.last_status_change_date END,
                      c.last_change) AS last_activity
      FROM application a LEFT JOIN c ON c.app_id = a.app_id
      WHERE a.status_id = 11 AND a.created_date <= TIMESTAMP '2026-07-01 00:00:00')
SELECT app_id, opening_id, last_activity,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_activity)) // 86400000000 AS idle_days
FROM a WHERE last_activity < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY
