-- The distribution of both tail weights.
SELECT column_name, count(*) AS n_rows, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x)::DOUBLE AS min_value, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.9) AS q90,
    quantile_cont(x, 0.95) AS q95, quantile_cont(x, 0.99) AS q99, max(x)::DOUBLE AS max_value
FROM {tail_weights} UNPIVOT (x FOR column_name IN (global_weight, station_weight))
GROUP BY ALL
