-- Quartiles, whiskers and outliers of reported rain.
WITH points AS (SELECT x FROM {reported_rain}),
box AS (
    SELECT quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
        q25 - 1.5 * (q75 - q25) - 1e-9 AS low, q75 + 1.5 * (q75 - q25) + 1e-9 AS high
    FROM points
)
SELECT count(*) AS n_values, max(q25) AS q25, max(q50) AS q50, max(q75) AS q75,
    min(x) FILTER (x >= low) AS whisker_low, max(x) FILTER (x <= high) AS whisker_high,
    count(*) FILTER (x < low) AS n_low_outliers, count(*) FILTER (x > high) AS n_high_outliers,
    max(x) AS max_value
FROM points, box
