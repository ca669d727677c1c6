-- The exact upper quantiles of each station's labels.
WITH sorted AS (
    SELECT location, count(*) AS n_rows, list(y_true ORDER BY y_true) AS xs FROM {training_split} GROUP BY ALL
),
tails AS (
    SELECT location, n_rows, xs[n_rows] AS max_value, p, p * (n_rows - 1) AS place, xs[floor(place)::INT + 1] AS low,
        low + (xs[ceil(place)::INT + 1] - low) * (place - floor(place)) AS q
    FROM (SELECT *, unnest([0.9, 0.95, 0.99, 0.995, 0.999]::DOUBLE[]) AS p FROM sorted)
)
SELECT location, n_rows,
    max(q) FILTER (p = 0.9) AS q90, max(q) FILTER (p = 0.95) AS q95, max(q) FILTER (p = 0.99) AS q99,
    max(q) FILTER (p = 0.995) AS q995, max(q) FILTER (p = 0.999) AS q999, max_value
FROM tails GROUP BY ALL
