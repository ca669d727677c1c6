-- The calendar, cyclical and season features of every reported date.
SELECT date,
    year(date)::INT AS year,
    month(date)::INT AS month,
    (isodow(date) - 1)::INT AS day_of_week,
    dayofyear(date)::INT AS day_of_year,
    weekofyear(date)::INT AS week_of_year,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
    sin(2 * pi() * day_of_year / 365) AS doy_sin, cos(2 * pi() * day_of_year / 365) AS doy_cos,
    sin(2 * pi() * week_of_year / 52) AS woy_sin, cos(2 * pi() * week_of_year / 52) AS woy_cos,
    (month % 12 // 3)::INT AS season,
    (doy_sin + doy_cos) / 2 AS season_intensity,
    (month IN (10, 11, 12, 1))::INT AS is_peak_rain_season
FROM (SELECT DISTINCT date FROM observations)
