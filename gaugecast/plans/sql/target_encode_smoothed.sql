-- The mean training rain of each station and month, shrunk towards the overall mean.
SELECT location, date, role,
    count(daily_rainfall_total_mm) OVER cell AS n_train,
    (coalesce(sum(daily_rainfall_total_mm) OVER cell, 0) + 50 * avg(daily_rainfall_total_mm) OVER ())
        / (n_train + 50) AS te_location_month
FROM {training_split}
WINDOW cell AS (PARTITION BY location, month(date))
