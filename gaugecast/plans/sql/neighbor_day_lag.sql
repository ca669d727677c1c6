-- The listed neighbours' mean and maximum rain on the same and the previous day.
WITH around AS (SELECT * FROM {listed_neighbor_rain} WHERE all_known)
SELECT p.location, p.date,
    same.mean_rain AS neighbor_rain_mean_lag0, same.max_rain AS neighbor_rain_max_lag0,
    previous.mean_rain AS neighbor_rain_mean_lag1, previous.max_rain AS neighbor_rain_max_lag1
FROM {daily_rain} p
LEFT JOIN around same ON same.location = p.location AND same.date = p.date
LEFT JOIN around previous ON previous.location = p.location AND previous.date = p.date - 1
