-- The 20 forecasts that the ensemble missed by most.
SELECT forecast_id, row_number() OVER (ORDER BY sq_err DESC, forecast_id)::INT AS error_rank,
    location, date, y_true, pred_ens, sq_err
FROM (SELECT *, (pred_ens - y_true) * (pred_ens - y_true) AS sq_err FROM {finite_forecasts})
WHERE sq_err IS NOT NULL QUALIFY error_rank <= 20
