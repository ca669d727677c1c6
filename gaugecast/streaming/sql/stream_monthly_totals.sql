-- Every station's monthly rain figures.
SELECT location, last_day(date) AS month_end, count(*)::INT AS n_days, count(rain)::INT AS n_values,
    (count(*) FILTER (rain > 1))::INT AS wet_days, coalesce(sum(rain), 0) AS total_mm, max(rain) AS max_mm
FROM {daily_rain} GROUP BY ALL
