-- First approval (status 3) per requisition and position.
SELECT opening_id, position_id, min(state_enter_date) AS first_approved_at,
       CAST(min(state_enter_date) AS DATE) AS pos_approved_on
FROM open_state_hist
WHERE status_id = 3 AND state_enter_date IS NOT NULL
GROUP BY opening_id, position_id
