-- The spread and shape of every report's temperatures.
SELECT report_id, location, date,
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
    END AS temp_asymmetry_bin
FROM {finite_reports}
