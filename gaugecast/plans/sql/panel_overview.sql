-- The size, stations and date range of both inputs.
SELECT 'observations' AS source, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE observations))::INT AS n_columns,
    count(DISTINCT location) AS n_stations, count(DISTINCT (location, date)) AS n_station_days,
    min(date) AS first_date, max(date) AS last_date
FROM observations
UNION ALL
SELECT 'future_observations' AS source, count(*) AS n_rows,
    (SELECT count(*) FROM (DESCRIBE future_observations))::INT AS n_columns,
    count(DISTINCT location) AS n_stations, count(DISTINCT (location, date)) AS n_station_days,
    min(date) AS first_date, max(date) AS last_date
FROM future_observations
