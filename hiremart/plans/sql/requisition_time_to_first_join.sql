-- Per active public requisition with a joined hire: hires, first approval, first join, whole days between.
WITH h AS (SELECT a.opening_id, count(*) AS hires, min(a.joined_date) AS first_joined_at
           FROM application a JOIN opening o ON o.opening_id = a.opening_id
           WHERE o.status_id IN (3, 4, 5) AND o.confidential IS FALSE AND a.status_id = 12
             AND a.joined_date IS NOT NULL
           GROUP BY a.opening_id),
ap AS (SELECT opening_id, min(state_enter_date) AS approved_at FROM open_state_hist
       WHERE status_id = 3 AND position_id = 0 AND state_enter_date IS NOT NULL GROUP BY opening_id)
SELECT h.opening_id, h.hires, ap.approved_at, h.first_joined_at,
       CAST(trunc((epoch_us(h.first_joined_at) - epoch_us(ap.approved_at)) / 86400000000.0) AS BIGINT) AS days_to_first_join
FROM h LEFT JOIN ap ON ap.opening_id = h.opening_id
