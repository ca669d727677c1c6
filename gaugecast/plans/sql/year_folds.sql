-- The rows of three folds that validate on the last three years with rows.
WITH labelled AS (SELECT location, date FROM {training_split}),
folds AS (
    SELECT (3 - row_number() OVER (ORDER BY validation_year DESC))::INT AS fold, validation_year
    FROM (SELECT DISTINCT year(date)::INT AS validation_year FROM labelled) QUALIFY fold >= 0
)
SELECT fold, location, date, validation_year, if(year(date) = validation_year, 'validation', 'train') AS role
FROM labelled JOIN folds ON year(date) <= validation_year
