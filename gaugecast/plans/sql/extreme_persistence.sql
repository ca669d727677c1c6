-- How each station's yearly extremes correlate with the previous ones.
WITH pairs AS (
    SELECT *, lag(extreme_count) OVER years AS previous_count, lag(extreme_max) OVER years AS previous_max
    FROM {yearly_extremes}
    WINDOW years AS (PARTITION BY location ORDER BY year)
    QUALIFY previous_count IS NOT NULL
)
SELECT location,
    CASE WHEN count(DISTINCT extreme_count) > 1 AND count(DISTINCT previous_count) > 1
        THEN corr(extreme_count, previous_count)
    END AS extreme_count_corr,
    CASE WHEN count(DISTINCT extreme_max) > 1 AND count(DISTINCT previous_max) > 1
        THEN corr(extreme_max, previous_max)
    END AS extreme_max_corr,
    count(*) + 1 AS n_years
FROM pairs GROUP BY location
