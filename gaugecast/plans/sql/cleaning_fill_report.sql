-- How many days of each series every stage of filling supplies.
SELECT location, column_name,
    count(*) AS n_days,
    count(observed) AS n_observed,
    count(interpolated) - count(observed) AS n_interpolated,
    count(monthly) - count(interpolated) AS n_month_mean,
    count(filled) - count(monthly) AS n_global_mean,
    count(*) - count(filled) AS n_missing,
    greatest(max(date - last_measured), count(*) - count(last_measured))::INT AS longest_null_run
FROM {fill_stages} GROUP BY ALL
