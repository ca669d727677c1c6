-- Dry and wet training rows, and their ratio per station and overall.
SELECT *, n_dry / nullif(n_wet, 0) AS station_wet_weight,
    sum(n_dry) OVER () / nullif(sum(n_wet) OVER (), 0) AS global_wet_weight
FROM (
    SELECT location, count(*) FILTER (is_wet = 0) AS n_dry, count(*) FILTER (is_wet = 1) AS n_wet
    FROM {training_split} WHERE role = 'train' GROUP BY location
)
