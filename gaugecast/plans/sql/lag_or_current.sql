-- The previous row's temperature, hourly peak and wind, or else the day's own.
SELECT location, date,
    coalesce(lag(mean_temperature_c) OVER days, mean_temperature_c) AS mean_temperature_c_lag1,
    coalesce(lag(highest_60_min_rainfall_mm) OVER days, highest_60_min_rainfall_mm) AS highest_60_min_rainfall_mm_lag1,
    coalesce(lag(mean_wind_speed_kmh) OVER days, mean_wind_speed_kmh) AS mean_wind_speed_kmh_lag1
FROM {panel}
WINDOW days AS (PARTITION BY location ORDER BY date)
