-- The defined correlation of every ordered pair of stations in the panel.
WITH rain AS (SELECT * FROM {daily_rain} WHERE rain IS NOT NULL)
SELECT a.location, b.location AS neighbor, corr(a.rain, b.rain) AS r, count(*) AS n_days
FROM rain a JOIN rain b ON a.date = b.date AND a.location <> b.location
GROUP BY ALL
HAVING min(a.rain) < max(a.rain) AND min(b.rain) < max(b.rain)
