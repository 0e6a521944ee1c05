-- Offer release to acceptance, each endpoint rounded to whole ms (half away from zero) first.
WITH r AS (
  SELECT app_id,
         CASE WHEN epoch_us(offer_released_date) >= 0 THEN (epoch_us(offer_released_date) + 500) // 1000
              ELSE -((500 - epoch_us(offer_released_date)) // 1000) END AS s,
         CASE WHEN epoch_us(offer_acceptance_date) >= 0 THEN (epoch_us(offer_acceptance_date) + 500) // 1000
              ELSE -((500 - epoch_us(offer_acceptance_date)) // 1000) END AS e
  FROM application)
SELECT app_id, coalesce(greatest(e - s, 0), 0) AS ttob FROM r
