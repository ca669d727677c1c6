-- Control totals of the four model inputs.
WITH cells AS (
    SELECT * FROM {report_cells}
    UNION ALL
    SELECT 'ground_truth' AS source, location, date, column_name, x
    FROM {finite_truth} UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (location, date))))
    UNION ALL
    SELECT 'external_series' AS source, 'all', date, column_name, x
    FROM {finite_climate_series} UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (date))))
)
SELECT source, location, column_name, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    count(x) AS n_values, min(x) AS min_value, max(x) AS max_value, sum(abs(x)) AS sum_abs
FROM cells GROUP BY ALL
