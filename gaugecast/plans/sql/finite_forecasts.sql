-- Every logged forecast, with non-finite values as null.
SELECT
    forecast_id, location, date,
    CASE WHEN isfinite(p_wet) THEN p_wet END AS p_wet,
    CASE WHEN isfinite(pred_a) THEN pred_a END AS pred_a,
    CASE WHEN isfinite(pred_b) THEN pred_b END AS pred_b,
    CASE WHEN isfinite(pred_ens) THEN pred_ens END AS pred_ens,
    CASE WHEN isfinite(y_true) THEN y_true END AS y_true
FROM forecast_log
