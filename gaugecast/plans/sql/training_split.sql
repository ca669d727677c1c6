-- The labelled rows, with each station's last 24 months masked for validation.
WITH labelled AS (
    SELECT *, coalesce(daily_rainfall_total_mm, 0) AS y_true,
        if(date > max(date) OVER (PARTITION BY location) - INTERVAL 24 MONTH, 'validation', 'train') AS role
    FROM {signal_days} WHERE year(date) >= 2016
)
SELECT location, date, role,
    CASE WHEN role = 'train' THEN y_true END AS daily_rainfall_total_mm,
    mean_temperature_c,
    maximum_temperature_c,
    minimum_temperature_c,
    mean_wind_speed_kmh,
    max_wind_speed_kmh,
    coalesce(highest_30_min_rainfall_mm, 0) AS highest_30_min_rainfall_mm,
    coalesce(highest_60_min_rainfall_mm, 0) AS highest_60_min_rainfall_mm,
    coalesce(highest_120_min_rainfall_mm, 0) AS highest_120_min_rainfall_mm,
    y_true, (y_true > 1)::INT AS is_wet
FROM labelled
