-- Whole hours (toward zero) from first pending (2) to first approved (3), requisition-level rows.
WITH f AS (SELECT opening_id, min(state_enter_date) FILTER (WHERE status_id = 2) AS pending_at,
                  min(state_enter_date) FILTER (WHERE status_id = 3) AS approved_at
           FROM open_state_hist WHERE position_id = 0 AND state_enter_date IS NOT NULL GROUP BY opening_id)
SELECT opening_id, pending_at, approved_at,
       CAST(trunc((epoch_us(approved_at) - epoch_us(pending_at)) / 3600000000.0) AS BIGINT) AS lag_hours
FROM f WHERE pending_at IS NOT NULL AND approved_at IS NOT NULL
