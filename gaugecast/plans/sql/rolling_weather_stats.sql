-- Rolling temperature, hourly peak and wind, the day itself included.
SELECT location, date,
    avg(mean_temperature_c) OVER (days ROWS 6 PRECEDING) AS mean_temp_roll_7d,
    max(highest_60_min_rainfall_mm) OVER (days ROWS 2 PRECEDING) AS max_rain_roll_3d,
    avg(mean_wind_speed_kmh) OVER (days ROWS 6 PRECEDING) AS mean_wind_roll_7d
FROM {panel}
WINDOW days AS (PARTITION BY location ORDER BY date)
