-- Per station and year: the days at or above the station's 0.95 quantile.
WITH rain AS (SELECT * FROM {daily_rain} WHERE rain IS NOT NULL),
sorted AS (SELECT location, list(rain ORDER BY rain) AS xs, 0.95e0 * (count(*) - 1) AS place FROM rain GROUP BY ALL),
thresholds AS (
    SELECT location, xs[floor(place)::INT + 1] AS low,
        low + (xs[ceil(place)::INT + 1] - low) * (place - floor(place)) AS threshold
    FROM sorted
)
SELECT location, year(date)::INT AS year, threshold, count(*) AS extreme_count, max(rain) AS extreme_max
FROM rain JOIN thresholds USING (location) WHERE rain >= threshold GROUP BY ALL
