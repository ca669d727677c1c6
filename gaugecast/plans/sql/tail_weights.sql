-- The weights of each labelled row by the highest quantile that it exceeds.
SELECT location, date, y_true,
    CASE
        WHEN y_true > q999 THEN 11
        WHEN y_true > q995 THEN 9
        WHEN y_true > q99 THEN 7
        WHEN y_true > q95 THEN 5
        WHEN y_true > q90 THEN 3
        ELSE 1
    END AS global_weight,
    CASE
        WHEN y_true > q999 THEN 10
        WHEN y_true > q995 THEN 8
        WHEN y_true > q99 THEN 6
        WHEN y_true > q95 THEN 4
        WHEN y_true > q90 THEN 2
        ELSE 1
    END AS station_weight
FROM {training_split} JOIN {station_quantiles} USING (location)
