-- The best of 1,000 mixes of the base predictions, each tried on every row.
SELECT count(*) AS n_rows, i::INT AS best_index, i / 999 AS weight_a, 1 - i / 999 AS weight_b,
    sqrt(avg((i / 999 * pred_a + (1 - i / 999) * pred_b - y_true) ** 2)) AS rmse,
    sqrt(avg((pred_a - y_true) ** 2)) AS rmse_a, sqrt(avg((pred_b - y_true) ** 2)) AS rmse_b
FROM (SELECT *, unnest(range(1000)) AS i FROM {finite_forecasts} WHERE pred_a + pred_b + y_true IS NOT NULL)
GROUP BY i ORDER BY rmse, i LIMIT 1
