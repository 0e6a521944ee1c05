-- One row per distinct transition (NULL dates grouped together) with first arrival and copies.
SELECT app_id, from_step, to_step, state_change_date, min(ingested_at) AS first_ingested_at, count(*) AS copies
FROM application_state_history GROUP BY 1, 2, 3, 4
