-- Every application at every month's end at which it was created and had not ended, with its latest step by then.
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(created_date)), date_trunc('month', max(created_date)),
                                              INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS next_month FROM application),
alive AS (SELECT DISTINCT a.app_id, m.next_month FROM application a JOIN months m ON a.created_date < m.next_month
          WHERE a.status_id IS NOT DISTINCT FROM 11 OR coalesce(a.last_status_change_date, a.created_date) >= m.next_month),
placed AS (SELECT l.app_id, l.next_month, coalesce(arg_max(h.to_step, (h.state_change_date, h.to_step)), 701) AS step_id
           FROM alive l LEFT JOIN application_state_history h ON h.app_id = l.app_id AND h.state_change_date < l.next_month
           GROUP BY 1, 2)
SELECT CAST(next_month - INTERVAL 1 DAY AS DATE) AS month_end, step_id, any_value(s.status_name) AS step_name, count(*) AS applications
FROM placed LEFT JOIN step_status s ON s.status_id = step_id GROUP BY 1, 2
