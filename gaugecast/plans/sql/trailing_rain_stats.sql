-- Statistics of the rain in the 7 and 91 rows before each day.
SELECT location, date, (date - lag(date) OVER days)::INT AS delta_days,
    count(rain) OVER last_7::INT AS rain_roll_count_7,
    avg(rain) OVER last_7 AS rain_roll_mean_7,
    sum(rain) OVER last_7 AS rain_roll_sum_7,
    min(rain) OVER last_7 AS rain_roll_min_7,
    max(rain) OVER last_7 AS rain_roll_max_7,
    median(rain) OVER last_7 AS rain_roll_median_7,
    stddev_samp(rain) OVER last_7 AS rain_roll_std_7,
    var_samp(rain) OVER last_7 AS rain_roll_var_7,
    count(rain) OVER last_91::INT AS rain_roll_count_91,
    avg(rain) OVER last_91 AS rain_roll_mean_91,
    sum(rain) OVER last_91 AS rain_roll_sum_91,
    min(rain) OVER last_91 AS rain_roll_min_91,
    max(rain) OVER last_91 AS rain_roll_max_91,
    median(rain) OVER last_91 AS rain_roll_median_91,
    stddev_samp(rain) OVER last_91 AS rain_roll_std_91,
    var_samp(rain) OVER last_91 AS rain_roll_var_91
FROM {daily_rain}
WINDOW days AS (PARTITION BY location ORDER BY date),
    last_7 AS (PARTITION BY location ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_91 AS (PARTITION BY location ORDER BY date ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING)
