-- A row for every day of each year in which a station has a row.
WITH reported AS (SELECT *, true AS found FROM {panel}),
calendar AS (
    SELECT location,
        unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT location, year(date) AS year FROM reported)
)
SELECT location, date, year(date)::INT AS year, dayofyear(date)::INT AS doy, found IS NULL AS is_added,
    reported.* EXCLUDE (location, date, found)
FROM calendar LEFT JOIN reported USING (location, date)
