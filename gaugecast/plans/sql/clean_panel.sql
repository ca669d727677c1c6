-- The gap-free panel with filled temperatures, winds and peaks.
WITH filled AS (
    SELECT location, date,
        max(filled) FILTER (column_name = 'mean_temperature_c') AS mean_temperature_c,
        max(filled) FILTER (column_name = 'maximum_temperature_c') AS maximum_temperature_c,
        max(filled) FILTER (column_name = 'minimum_temperature_c') AS minimum_temperature_c,
        max(filled) FILTER (column_name = 'mean_wind_speed_kmh') AS mean_wind_speed_kmh,
        max(filled) FILTER (column_name = 'max_wind_speed_kmh') AS max_wind_speed_kmh
    FROM {fill_stages} GROUP BY ALL
)
SELECT
    date, location, daily_rainfall_total_mm,
    filled.mean_temperature_c,
    filled.maximum_temperature_c,
    filled.minimum_temperature_c,
    filled.mean_wind_speed_kmh,
    filled.max_wind_speed_kmh,
    coalesce(highest_30_min_rainfall_mm, 0) AS highest_30_min_rainfall_mm,
    coalesce(highest_60_min_rainfall_mm, 0) AS highest_60_min_rainfall_mm,
    coalesce(highest_120_min_rainfall_mm, 0) AS highest_120_min_rainfall_mm
FROM {unbroken_days} JOIN filled USING (location, date)
