-- Every report of a station-day that was forecast.
SELECT * EXCLUDE (received_at) FROM {finite_reports} SEMI JOIN forecast_log USING (location, date)
