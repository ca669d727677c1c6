-- Every station-day's rain with its lags and trailing means.
SELECT location, date, rain,
    lag(rain, 1) OVER days AS rain_lag_1,
    avg(rain) OVER (days ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rain_roll_mean_1,
    lag(rain, 2) OVER days AS rain_lag_2,
    avg(rain) OVER (days ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rain_roll_mean_2,
    lag(rain, 3) OVER days AS rain_lag_3,
    avg(rain) OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rain_roll_mean_3,
    lag(rain, 7) OVER days AS rain_lag_7,
    avg(rain) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rain_roll_mean_7,
    lag(rain, 14) OVER days AS rain_lag_14,
    avg(rain) OVER (days ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rain_roll_mean_14,
    lag(rain, 28) OVER days AS rain_lag_28,
    avg(rain) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS rain_roll_mean_28,
    lag(rain, 60) OVER days AS rain_lag_60,
    avg(rain) OVER (days ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS rain_roll_mean_60,
    lag(rain, 91) OVER days AS rain_lag_91,
    avg(rain) OVER (days ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) AS rain_roll_mean_91
FROM {daily_rain}
WINDOW days AS (PARTITION BY location ORDER BY date)
