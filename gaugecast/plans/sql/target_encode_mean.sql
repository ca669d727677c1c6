-- The plain mean rain of each row's station and month.
WITH history AS (SELECT * FROM {daily_rain}),
months AS (SELECT location, month(date) AS month, true AS found, avg(rain) AS mean_rain FROM history GROUP BY ALL),
stacked AS (
    SELECT 'history' AS source, location, date, month(date) AS month FROM history
    UNION ALL
    SELECT 'future', location, date, month(date) FROM {future_panel}
)
SELECT source, location, date, found IS NOT NULL AS seen,
    if(found, mean_rain, (SELECT avg(rain) FROM history)) AS loc_month_avg_target
FROM stacked LEFT JOIN months USING (location, month)
