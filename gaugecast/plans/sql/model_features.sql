-- The model inputs of train and validation rows, fitted on the train rows.
WITH split AS (SELECT * FROM {training_split}),
train AS (SELECT * FROM split WHERE role = 'train'),
station_medians AS (SELECT location, median(COLUMNS('temperature|wind|highest')) FROM train GROUP BY location),
medians AS (SELECT median(COLUMNS('temperature|wind|highest')) FROM train),
bounds AS (SELECT min(date) AS first_date, nullif(max(date) - min(date), 0) AS span FROM train),
filled AS (
    SELECT location, date, role,
        coalesce(r.mean_temperature_c, s.mean_temperature_c, m.mean_temperature_c)
            AS mean_temperature_c,
        coalesce(r.maximum_temperature_c, s.maximum_temperature_c, m.maximum_temperature_c)
            AS maximum_temperature_c,
        coalesce(r.minimum_temperature_c, s.minimum_temperature_c, m.minimum_temperature_c)
            AS minimum_temperature_c,
        coalesce(r.mean_wind_speed_kmh, s.mean_wind_speed_kmh, m.mean_wind_speed_kmh)
            AS mean_wind_speed_kmh,
        coalesce(r.max_wind_speed_kmh, s.max_wind_speed_kmh, m.max_wind_speed_kmh)
            AS max_wind_speed_kmh,
        coalesce(r.highest_30_min_rainfall_mm, s.highest_30_min_rainfall_mm, m.highest_30_min_rainfall_mm)
            AS highest_30_min_rainfall_mm,
        coalesce(r.highest_60_min_rainfall_mm, s.highest_60_min_rainfall_mm, m.highest_60_min_rainfall_mm)
            AS highest_60_min_rainfall_mm,
        coalesce(r.highest_120_min_rainfall_mm, s.highest_120_min_rainfall_mm, m.highest_120_min_rainfall_mm)
            AS highest_120_min_rainfall_mm
    FROM split r LEFT JOIN station_medians s USING (location), medians m
)
SELECT filled.*, calendar.* EXCLUDE (date),
    1 / (1 + exp(5 - 10 * (date - first_date) / span)) AS time_sigmoid,
    te_location_month,
    maximum_temperature_c - minimum_temperature_c AS temp_range_c,
    mean_temperature_c - minimum_temperature_c AS temp_mean_minus_min,
    maximum_temperature_c - mean_temperature_c AS temp_max_minus_mean,
    temp_mean_minus_min / nullif(temp_range_c + 1e-6, 0) AS temp_mean_position,
    temp_mean_minus_min - temp_max_minus_mean AS temp_asymmetry,
    CASE WHEN temp_range_c < 0 THEN NULL
        WHEN temp_range_c <= 5 THEN 0
        WHEN temp_range_c <= 10 THEN 1
        WHEN temp_range_c <= 15 THEN 2
        WHEN temp_range_c <= 20 THEN 3
        WHEN temp_range_c <= 100 THEN 4
    END AS temp_range_bin,
    CASE WHEN temp_mean_position < 0 THEN NULL
        WHEN temp_mean_position <= 0.33 THEN 0
        WHEN temp_mean_position <= 0.66 THEN 1
        WHEN temp_mean_position <= 1 THEN 2
    END AS temp_mean_position_bin,
    CASE WHEN temp_asymmetry < -100 THEN NULL
        WHEN temp_asymmetry <= -2 THEN 0
        WHEN temp_asymmetry <= 2 THEN 1
        WHEN temp_asymmetry <= 100 THEN 2
    END AS temp_asymmetry_bin,
    coalesce(max_wind_speed_kmh / nullif(mean_wind_speed_kmh, 0), 1) AS wind_gust_factor,
    coalesce(highest_60_min_rainfall_mm / nullif(highest_30_min_rainfall_mm, 0), 1) AS rain_intensity_ratio,
    CASE WHEN highest_30_min_rainfall_mm < 0 THEN NULL
        WHEN highest_30_min_rainfall_mm <= 0.1 THEN 0
        WHEN highest_30_min_rainfall_mm <= 1 THEN 1
        WHEN highest_30_min_rainfall_mm <= 5 THEN 2
        WHEN highest_30_min_rainfall_mm <= 10 THEN 3
        WHEN highest_30_min_rainfall_mm <= 20 THEN 4
        WHEN highest_30_min_rainfall_mm <= 50 THEN 5
        WHEN highest_30_min_rainfall_mm <= 300 THEN 6
    END AS highest_30_min_rainfall_mm_bin,
    CASE WHEN highest_60_min_rainfall_mm < 0 THEN NULL
        WHEN highest_60_min_rainfall_mm <= 0.1 THEN 0
        WHEN highest_60_min_rainfall_mm <= 1 THEN 1
        WHEN highest_60_min_rainfall_mm <= 5 THEN 2
        WHEN highest_60_min_rainfall_mm <= 10 THEN 3
        WHEN highest_60_min_rainfall_mm <= 20 THEN 4
        WHEN highest_60_min_rainfall_mm <= 50 THEN 5
        WHEN highest_60_min_rainfall_mm <= 300 THEN 6
    END AS highest_60_min_rainfall_mm_bin,
    CASE WHEN highest_120_min_rainfall_mm < 0 THEN NULL
        WHEN highest_120_min_rainfall_mm <= 0.1 THEN 0
        WHEN highest_120_min_rainfall_mm <= 1 THEN 1
        WHEN highest_120_min_rainfall_mm <= 5 THEN 2
        WHEN highest_120_min_rainfall_mm <= 10 THEN 3
        WHEN highest_120_min_rainfall_mm <= 20 THEN 4
        WHEN highest_120_min_rainfall_mm <= 50 THEN 5
        WHEN highest_120_min_rainfall_mm <= 300 THEN 6
    END AS highest_120_min_rainfall_mm_bin,
    avg(mean_temperature_c) OVER (days ROWS 6 PRECEDING) AS mean_temp_roll_7d,
    max(highest_60_min_rainfall_mm) OVER (days ROWS 2 PRECEDING) AS max_rain_roll_3d,
    avg(mean_wind_speed_kmh) OVER (days ROWS 6 PRECEDING) AS mean_wind_roll_7d,
    mean_wind_speed_kmh * highest_60_min_rainfall_mm AS wind_x_rain
FROM filled
JOIN {calendar_features} calendar USING (date)
JOIN {target_encode_smoothed} USING (location, date), bounds
WINDOW days AS (PARTITION BY location ORDER BY date)
