-- The listed neighbours' mean rain some places earlier on the panel's date axis.
WITH axis AS (SELECT date, row_number() OVER (ORDER BY date) AS step FROM (SELECT DISTINCT date FROM observations)),
around AS (SELECT * FROM {listed_neighbor_rain}),
lagged AS (
    SELECT location, step + k AS step,
        max(mean_rain) FILTER (k = 1) AS nbr_target_mean_lag1,
        max(mean_rain) FILTER (k = 2) AS nbr_target_mean_lag2,
        max(mean_rain) FILTER (k = 3) AS nbr_target_mean_lag3,
        max(mean_rain) FILTER (k = 7) AS nbr_target_mean_lag7,
        max(mean_rain) FILTER (k = 14) AS nbr_target_mean_lag14,
        max(mean_rain) FILTER (k = 28) AS nbr_target_mean_lag28,
        max(mean_rain) FILTER (k = 60) AS nbr_target_mean_lag60,
        max(mean_rain) FILTER (k = 91) AS nbr_target_mean_lag91
    FROM (SELECT *, unnest([1, 2, 3, 7, 14, 28, 60, 91]) AS k FROM around JOIN axis USING (date))
    GROUP BY ALL
)
SELECT location, date, lagged.* EXCLUDE (location, step)
FROM {daily_rain} JOIN axis USING (date) LEFT JOIN lagged USING (location, step)
