-- Applications per day, every day from the first to the last, with a trailing 7-day sum.
WITH d AS (SELECT CAST(created_date AS DATE) AS day, count(*) AS n FROM application GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT cal.day, coalesce(d.n, 0) AS applications FROM cal LEFT JOIN d ON d.day = cal.day)
SELECT day, applications,
       CAST(sum(applications) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM f
