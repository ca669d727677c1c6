-- The correlation of every two stations' mean reported rain.
WITH rain AS (
    SELECT location, date, if(min(x) = max(x), min(x), avg(x)) AS rain
    FROM (SELECT *, daily_rainfall_total_mm AS x FROM observations) WHERE isfinite(x) GROUP BY ALL
)
SELECT a.location AS location_a, b.location AS location_b, count(*) AS n_days, corr(a.rain, b.rain) AS r
FROM rain a JOIN rain b ON a.date = b.date AND a.location < b.location
GROUP BY ALL
HAVING min(a.rain) < max(a.rain) AND min(b.rain) < max(b.rain)
