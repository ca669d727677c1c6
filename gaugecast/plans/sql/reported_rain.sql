-- Every finite rain value as delivered.
SELECT daily_rainfall_total_mm AS x FROM observations WHERE isfinite(daily_rainfall_total_mm)
