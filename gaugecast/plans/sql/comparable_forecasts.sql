-- The logged forecasts that have all three predictions and the truth.
SELECT * FROM {finite_forecasts}
WHERE pred_a IS NOT NULL AND pred_b IS NOT NULL AND pred_ens IS NOT NULL AND y_true IS NOT NULL
