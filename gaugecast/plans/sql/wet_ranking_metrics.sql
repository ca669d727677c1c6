-- The ROC area by rank sums, and the average precision, of the wet probability.
WITH ranked AS (
    SELECT y_true > 1 AS wet,
        rank() OVER (ORDER BY p_wet) + (count(*) OVER (PARTITION BY p_wet) - 1) / 2 AS mid_rank,
        avg((y_true > 1)::INT) OVER (ORDER BY p_wet DESC) AS precision_here
    FROM {finite_forecasts} WHERE p_wet + y_true IS NOT NULL
)
SELECT count(*) FILTER (wet) AS n_wet, count(*) FILTER (NOT wet) AS n_dry,
    (sum(mid_rank) FILTER (wet) - n_wet * (n_wet + 1) / 2) / nullif(n_wet * n_dry, 0) AS roc_auc,
    avg(precision_here) FILTER (wet) AS average_precision
FROM ranked
