-- The panel rows that have any measure.
SELECT * FROM {panel}
WHERE coalesce(
    daily_rainfall_total_mm,
    mean_temperature_c,
    maximum_temperature_c,
    minimum_temperature_c,
    mean_wind_speed_kmh,
    max_wind_speed_kmh,
    highest_30_min_rainfall_mm,
    highest_60_min_rainfall_mm,
    highest_120_min_rainfall_mm
) IS NOT NULL
