-- Per active public requisition: applications, qualified ones, mean ttq and tto of those having them.
WITH apps AS (SELECT a.* FROM application a JOIN opening o ON o.opening_id = a.opening_id
              WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE),
ttq AS (SELECT a.app_id, max(coalesce(greatest((epoch_us(h.state_change_date) - epoch_us(a.created_date) + 500) // 1000, 0), 0)) AS v
        FROM apps a JOIN application_state_history h ON h.app_id = a.app_id
        WHERE h.from_step = 701 AND h.to_step = 702 GROUP BY a.app_id),
tto AS (SELECT a.app_id, coalesce(greatest((epoch_us(a.offer_released_date) - epoch_us(max(e.eval_by_time)) + 500) // 1000, 0), 0) AS v
        FROM apps a JOIN evaluation e ON e.application_id = a.app_id GROUP BY a.app_id, a.offer_released_date)
SELECT a.opening_id, count(*) AS applications, count(ttq.v) AS qualified_applications,
       avg(ttq.v) AS avg_ttq_ms, avg(tto.v) AS avg_tto_ms
FROM apps a LEFT JOIN ttq ON ttq.app_id = a.app_id LEFT JOIN tto ON tto.app_id = a.app_id
GROUP BY a.opening_id
