-- Each station's latest forecasts beside the rain that it reported.
SELECT location, date, (row_number() OVER (PARTITION BY location ORDER BY date) - 1)::INT AS series_index,
    rain AS actual, pred_ens AS predicted, pred_ens - rain AS residual
FROM {latest_forecasts} LEFT JOIN {daily_rain} USING (location, date)
