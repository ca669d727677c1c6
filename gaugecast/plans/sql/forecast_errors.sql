-- The errors of every logged forecast.
SELECT forecast_id, location, date, y_true,
    pred_a - y_true AS err_a, abs(err_a) AS abs_err_a, err_a * err_a AS sq_err_a,
    pred_b - y_true AS err_b, abs(err_b) AS abs_err_b, err_b * err_b AS sq_err_b,
    pred_ens - y_true AS err_ens, abs(err_ens) AS abs_err_ens, err_ens * err_ens AS sq_err_ens
FROM {finite_forecasts}
