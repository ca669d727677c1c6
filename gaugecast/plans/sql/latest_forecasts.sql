-- The latest logged forecast of every station-day.
SELECT * FROM {finite_forecasts}
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY forecast_id DESC) = 1
