-- Reported rain in 50 equal bins.
WITH points AS (SELECT x FROM {reported_rain}),
bounds AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM points HAVING count(*) > 0
),
counts AS (
    SELECT least(floor(50 * (x - lo) / (hi - lo)), 49)::INT AS bin, count(*) AS n FROM points, bounds GROUP BY ALL
)
SELECT bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
    coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(50))::INT AS bin FROM bounds) LEFT JOIN counts USING (bin)
