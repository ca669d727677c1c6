-- The rows of each station's five time-ordered folds.
WITH numbered AS (
    SELECT location, date, (row_number() OVER (PARTITION BY location ORDER BY date) - 1)::INT AS row_index,
        count(*) OVER (PARTITION BY location) AS n
    FROM {training_split}
)
SELECT fold, location, date, row_index, if(row_index < n - (5 - fold) * (n // 6), 'train', 'validation') AS role
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM numbered WHERE n >= 6)
WHERE row_index < n - (4 - fold) * (n // 6)
