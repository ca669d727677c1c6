-- The root mean squared error of each logged model.
SELECT count(*) AS n_rows,
    sqrt(avg((pred_a - y_true) ** 2)) AS rmse_a,
    sqrt(avg((pred_b - y_true) ** 2)) AS rmse_b,
    sqrt(avg((pred_ens - y_true) ** 2)) AS rmse_ens
FROM {comparable_forecasts}
