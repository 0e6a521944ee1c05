-- Milliseconds from creation to the requisition's first requisition-level approval, floored at 0.
SELECT a.app_id,
       greatest((epoch_us(min(h.state_enter_date)) - epoch_us(a.created_date) + 500) // 1000, 0) AS tts
FROM application a JOIN open_state_hist h ON h.opening_id = a.opening_id
WHERE h.status_id = 3 AND h.position_id = 0 AND h.state_enter_date IS NOT NULL
GROUP BY a.app_id, a.created_date
