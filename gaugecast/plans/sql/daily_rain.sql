-- The rain of every station-day.
SELECT location, date, daily_rainfall_total_mm AS rain FROM {panel}
