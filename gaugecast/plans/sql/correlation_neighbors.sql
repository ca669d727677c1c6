-- Each station's five best-correlated other stations.
SELECT location, neighbor,
    row_number() OVER (PARTITION BY location ORDER BY round(r, 9) DESC, neighbor)::INT AS neighbor_rank,
    r, n_days
FROM {rain_correlations}
WHERE round(r, 9) > 0.3
QUALIFY neighbor_rank <= 5
