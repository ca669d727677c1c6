-- What each row's design vector holds.
WITH split AS (SELECT * FROM {training_split}),
categories AS (
    SELECT location, (row_number() OVER (ORDER BY location) - 1)::INT AS hot_index
    FROM (SELECT DISTINCT location FROM split WHERE role = 'train')
)
SELECT location, date, role, (SELECT count(*) + 8 FROM categories)::INT AS width, hot_index,
    highest_30_min_rainfall_mm,
    highest_60_min_rainfall_mm,
    highest_120_min_rainfall_mm,
    mean_temperature_c,
    maximum_temperature_c,
    minimum_temperature_c,
    mean_wind_speed_kmh,
    max_wind_speed_kmh
FROM split LEFT JOIN categories USING (location)
