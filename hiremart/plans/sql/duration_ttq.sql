-- Milliseconds from creation to each 701->702 transition, floored at 0; the largest per application.
SELECT a.app_id,
       max(coalesce(greatest((epoch_us(h.state_change_date) - epoch_us(a.created_date) + 500) // 1000, 0), 0)) AS ttq
FROM application a JOIN application_state_history h ON h.app_id = a.app_id
WHERE h.from_step = 701 AND h.to_step = 702
GROUP BY a.app_id
