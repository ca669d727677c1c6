-- The listed neighbours' mean rain along each station's own rows.
WITH rain AS (SELECT * FROM {daily_rain}),
around AS (SELECT * FROM {listed_neighbor_rain} WHERE mean_rain IS NOT NULL),
means AS (
    SELECT location, date,
        CASE
            WHEN location IN (SELECT location FROM stations EXCEPT SELECT location FROM around)
                AND date IN (SELECT date FROM rain WHERE rain IS NOT NULL) THEN 0
            ELSE mean_rain
        END AS mean_rain
    FROM rain LEFT JOIN around USING (location, date)
)
SELECT location, date,
    lag(mean_rain, 1) OVER days AS nbr_rain_mean_lag1,
    lag(mean_rain, 2) OVER days AS nbr_rain_mean_lag2,
    lag(mean_rain, 3) OVER days AS nbr_rain_mean_lag3
FROM means
WINDOW days AS (PARTITION BY location ORDER BY date)
