-- Least squares on two base predictions that are not collinear.
WITH moments AS (
    SELECT avg(pred_a) AS a, avg(pred_b) AS b, avg(y_true) AS y,
        var_pop(pred_a) AS aa, var_pop(pred_b) AS bb, covar_pop(pred_a, pred_b) AS ab,
        covar_pop(pred_a, y_true) AS ay, covar_pop(pred_b, y_true) AS yb
    FROM {finite_forecasts} WHERE pred_a + pred_b + y_true IS NOT NULL
),
fit AS (
    SELECT (ay * bb - yb * ab) / (aa * bb - ab * ab) AS coef_a, (yb * aa - ay * ab) / (aa * bb - ab * ab) AS coef_b,
        y - coef_a * a - coef_b * b AS intercept
    FROM moments
)
SELECT forecast_id, intercept, coef_a, coef_b, intercept + coef_a * pred_a + coef_b * pred_b AS meta_lr
FROM {finite_forecasts}, fit
