-- Every future report, with non-finite measures as null.
SELECT
    report_id, location, date,
    CASE WHEN isfinite(mean_temperature_c) THEN mean_temperature_c END AS mean_temperature_c,
    CASE WHEN isfinite(maximum_temperature_c) THEN maximum_temperature_c END AS maximum_temperature_c,
    CASE WHEN isfinite(minimum_temperature_c) THEN minimum_temperature_c END AS minimum_temperature_c,
    CASE WHEN isfinite(mean_wind_speed_kmh) THEN mean_wind_speed_kmh END AS mean_wind_speed_kmh,
    CASE WHEN isfinite(max_wind_speed_kmh) THEN max_wind_speed_kmh END AS max_wind_speed_kmh,
    CASE WHEN isfinite(highest_30_min_rainfall_mm) THEN highest_30_min_rainfall_mm END AS highest_30_min_rainfall_mm,
    CASE WHEN isfinite(highest_60_min_rainfall_mm) THEN highest_60_min_rainfall_mm END AS highest_60_min_rainfall_mm,
    CASE WHEN isfinite(highest_120_min_rainfall_mm) THEN highest_120_min_rainfall_mm END AS highest_120_min_rainfall_mm
FROM future_observations
