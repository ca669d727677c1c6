-- Monthly rain totals of the five stations with the most rows.
WITH rain AS (SELECT * FROM {daily_rain}),
chosen AS (
    SELECT location, count(*) AS station_rows,
        row_number() OVER (ORDER BY count(*) DESC, location)::INT AS station_rank,
        generate_series(date_trunc('month', min(date)), max(date)::TIMESTAMP, INTERVAL 1 MONTH) AS months
    FROM rain GROUP BY location QUALIFY station_rank <= 5
),
totals AS (SELECT location, last_day(date) AS month_end, sum(rain) AS total FROM rain GROUP BY ALL)
SELECT location, month_end, station_rank, station_rows, coalesce(total, 0) AS total_mm
FROM (SELECT *, last_day(unnest(months)) AS month_end FROM chosen) LEFT JOIN totals USING (location, month_end)
