-- Gustiness, rain intensity and peak bins of every report.
SELECT report_id, location, date,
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
    END AS highest_120_min_rainfall_mm_bin
FROM {finite_reports}
