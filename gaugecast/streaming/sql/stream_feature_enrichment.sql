-- Every distinct future report with fitted medians, its encoding and the climate series.
WITH labelled AS (SELECT * FROM {training_split}),
station_medians AS (SELECT location, median(COLUMNS('temperature|wind|highest')) FROM labelled GROUP BY location),
medians AS (SELECT median(COLUMNS('temperature|wind|highest')) FROM labelled),
months AS (SELECT location, month(date) AS month, count(*) AS n, sum(y_true) AS total FROM labelled GROUP BY ALL)
SELECT report_id, location, date,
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
    (coalesce(total, 0) + 50 * (SELECT avg(y_true) FROM labelled)) / (coalesce(n, 0) + 50) AS te_location_month,
    oni, dmi, rh, aqi
FROM (SELECT DISTINCT *, month(date) AS month FROM {finite_future_reports}) r
LEFT JOIN station_medians s USING (location)
LEFT JOIN months USING (location, month)
LEFT JOIN {finite_climate_series} USING (date), medians m
