-- Each station's wet days, with its last year held out.
WITH held AS (
    SELECT location, date, y_true, (max(date) OVER (PARTITION BY location) - INTERVAL 1 YEAR)::DATE AS cutoff
    FROM {training_split}
)
SELECT *, if(date >= cutoff, 'validation', 'train') AS role,
    count(*) FILTER (date < cutoff) OVER (PARTITION BY location) AS n_train_wet,
    count(*) FILTER (date >= cutoff) OVER (PARTITION BY location) AS n_validation_wet,
    n_train_wet >= 1 AND n_validation_wet >= 20 AS tunable
FROM held WHERE y_true > 1
