-- Each station's three best-correlated stations of its own network.
WITH peers AS (
    SELECT network, a.location, b.location AS neighbor FROM stations a JOIN stations b USING (network)
)
SELECT network, location, neighbor,
    row_number() OVER (PARTITION BY location ORDER BY round(r, 9) DESC, neighbor)::INT AS neighbor_rank,
    r, n_days
FROM {rain_correlations} JOIN peers USING (location, neighbor)
WHERE round(r, 9) > 0.61
QUALIFY neighbor_rank <= 3
