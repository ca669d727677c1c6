-- History and future rows filled with the medians of the history.
WITH history AS (SELECT * FROM {panel}),
station_medians AS (SELECT location, median(COLUMNS('temperature|wind|highest')) FROM history GROUP BY location),
medians AS (SELECT median(COLUMNS('temperature|wind|highest')) FROM history),
stacked AS (
    SELECT 'history' AS source, * FROM history
    UNION ALL BY NAME
    SELECT 'future' AS source, * FROM {future_panel}
)
SELECT source, location, date,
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
        AS highest_120_min_rainfall_mm,
    (r.mean_temperature_c IS NULL AND m.mean_temperature_c IS NOT NULL)::INT
        + (r.maximum_temperature_c IS NULL AND m.maximum_temperature_c IS NOT NULL)::INT
        + (r.minimum_temperature_c IS NULL AND m.minimum_temperature_c IS NOT NULL)::INT
        + (r.mean_wind_speed_kmh IS NULL AND m.mean_wind_speed_kmh IS NOT NULL)::INT
        + (r.max_wind_speed_kmh IS NULL AND m.max_wind_speed_kmh IS NOT NULL)::INT
        + (r.highest_30_min_rainfall_mm IS NULL AND m.highest_30_min_rainfall_mm IS NOT NULL)::INT
        + (r.highest_60_min_rainfall_mm IS NULL AND m.highest_60_min_rainfall_mm IS NOT NULL)::INT
        + (r.highest_120_min_rainfall_mm IS NULL AND m.highest_120_min_rainfall_mm IS NOT NULL)::INT AS n_filled
FROM stacked r LEFT JOIN station_medians s USING (location), medians m
