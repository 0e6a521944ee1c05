-- Days from the first approval to the first hire by 1 July 2026, or to that day while still open.
WITH approved AS (SELECT opening_id, min(state_enter_date) AS at FROM open_state_hist
                  WHERE status_id = 3 GROUP BY 1 HAVING min(state_enter_date) <= TIMESTAMP '2026-07-01'),
hired AS (SELECT opening_id, min(offer_acceptance_date) AS at FROM application
          WHERE status_id = 12 AND offer_acceptance_date <= TIMESTAMP '2026-07-01' GROUP BY 1),
states AS (SELECT o.opening_id, a.at AS approved_at, h.at AS hired_at,
                  CASE WHEN h.at IS NOT NULL THEN 'filled' WHEN o.status_id IN (3, 4, 5) THEN 'open' ELSE 'ended' END AS state
           FROM opening o JOIN approved a USING (opening_id) LEFT JOIN hired h USING (opening_id))
SELECT opening_id, approved_at AS first_approved_at, hired_at AS first_hired_at, state,
       CASE WHEN state <> 'ended'
            THEN greatest(0, (epoch_us(coalesce(hired_at, TIMESTAMP '2026-07-01')) - epoch_us(approved_at)) // 86400000000) END AS days
FROM states
