-- The profile of every measure of the history and future reports.
SELECT source, column_name, count(*) AS n_rows, count(x) AS n_values,
    100e0 * (count(*) - count(x)) / count(*) AS null_pct,
    avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
    max(x) AS max_value
FROM {report_cells} GROUP BY ALL
