-- The errors of the smoothed station-month mean in each year fold.
WITH dealt AS (
    SELECT f.*, y_true, CASE WHEN f.role = 'train' THEN y_true END AS known
    FROM {year_folds} f JOIN {training_split} USING (location, date)
),
scored AS (
    SELECT *,
        (coalesce(sum(known) OVER cell, 0) + 50 * avg(known) OVER (PARTITION BY fold))
            / (count(known) OVER cell + 50) - y_true AS miss
    FROM dealt WINDOW cell AS (PARTITION BY fold, location, month(date))
)
SELECT fold, validation_year, count(known) AS n_train, count(*) - count(known) AS n_validation,
    sqrt(avg(miss * miss) FILTER (known IS NULL)) AS rmse, avg(abs(miss)) FILTER (known IS NULL) AS mae
FROM scored GROUP BY ALL
