-- The mean daily rain of each calendar month.
SELECT month(date)::INT AS month, count(rain) AS n_values, avg(rain) AS mean_rain
FROM {daily_rain} GROUP BY ALL
