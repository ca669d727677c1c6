-- The rows and values of every year from the first to the last.
WITH years AS (SELECT unnest(generate_series(min(year(date)), max(year(date)))) AS year FROM observations)
SELECT make_date(year, 12, 31) AS year_end, count(date) AS n_rows,
    count(daily_rainfall_total_mm) AS n_daily_rainfall_total_mm,
    count(mean_temperature_c) AS n_mean_temperature_c,
    count(maximum_temperature_c) AS n_maximum_temperature_c,
    count(minimum_temperature_c) AS n_minimum_temperature_c,
    count(mean_wind_speed_kmh) AS n_mean_wind_speed_kmh,
    count(max_wind_speed_kmh) AS n_max_wind_speed_kmh,
    count(highest_30_min_rainfall_mm) AS n_highest_30_min_rainfall_mm,
    count(highest_60_min_rainfall_mm) AS n_highest_60_min_rainfall_mm,
    count(highest_120_min_rainfall_mm) AS n_highest_120_min_rainfall_mm
FROM years LEFT JOIN {finite_reports} ON year(date) = year GROUP BY ALL
