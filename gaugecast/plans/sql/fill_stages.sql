-- Every temperature and wind cell of the unbroken days after each stage of filling.
WITH cells AS (
    SELECT location, date, column_name, observed
    FROM {unbroken_days} UNPIVOT INCLUDE NULLS (observed FOR column_name IN (
        mean_temperature_c,
        maximum_temperature_c,
        minimum_temperature_c,
        mean_wind_speed_kmh,
        max_wind_speed_kmh
    ))
),
known AS (SELECT * FROM cells WHERE observed IS NOT NULL),
lines AS (
    SELECT c.*, b.date AS last_measured,
        CASE
            WHEN c.observed IS NOT NULL THEN c.observed
            WHEN c.date - b.date > 3 THEN NULL
            WHEN a.date IS NULL THEN b.observed
            ELSE b.observed + (a.observed - b.observed) * (c.date - b.date) / (a.date - b.date)
        END AS interpolated
    FROM cells c
    ASOF LEFT JOIN known b ON c.location = b.location AND c.column_name = b.column_name AND c.date >= b.date
    ASOF LEFT JOIN known a ON c.location = a.location AND c.column_name = a.column_name AND c.date <= a.date
),
months AS (
    SELECT *,
        coalesce(interpolated, avg(interpolated) OVER (PARTITION BY location, column_name, month(date))) AS monthly
    FROM lines
)
SELECT *, coalesce(monthly, avg(monthly) OVER (PARTITION BY column_name)) AS filled FROM months
