-- Shipments by supplier and day, with their role, lags, filled price and encoded month.
WITH daily AS (
    SELECT l_suppkey, l_shipdate::DATE AS l_shipdate,
        avg(l_quantity) FILTER (isfinite(l_quantity)) AS l_quantity,
        avg(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS l_extendedprice
    FROM lineitem WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL GROUP BY 1, 2
), split AS (
    SELECT *, l_shipdate <= max(l_shipdate) OVER (PARTITION BY l_suppkey) - INTERVAL 24 MONTH AS trains FROM daily
)
SELECT l_suppkey, l_shipdate, if(trains, 'train', 'validation') AS role,
    (l_shipdate - lag(l_shipdate) OVER days)::INTEGER AS delta_days, l_quantity, l_extendedprice,
    coalesce(
        l_extendedprice,
        median(l_extendedprice) FILTER (trains) OVER (PARTITION BY l_suppkey),
        (SELECT median(l_extendedprice) FROM split WHERE trains)
    ) AS l_extendedprice_filled,
    lag(l_extendedprice, 1) OVER days AS l_extendedprice_lag_1,
    avg(l_extendedprice) OVER (days ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS l_extendedprice_roll_mean_1,
    lag(l_extendedprice, 2) OVER days AS l_extendedprice_lag_2,
    avg(l_extendedprice) OVER (days ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS l_extendedprice_roll_mean_2,
    lag(l_extendedprice, 3) OVER days AS l_extendedprice_lag_3,
    avg(l_extendedprice) OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS l_extendedprice_roll_mean_3,
    lag(l_extendedprice, 7) OVER days AS l_extendedprice_lag_7,
    avg(l_extendedprice) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS l_extendedprice_roll_mean_7,
    lag(l_extendedprice, 14) OVER days AS l_extendedprice_lag_14,
    avg(l_extendedprice) OVER (days ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS l_extendedprice_roll_mean_14,
    lag(l_quantity, 1) OVER days AS l_quantity_lag_1,
    avg(l_quantity) OVER (days ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS l_quantity_roll_mean_1,
    lag(l_quantity, 2) OVER days AS l_quantity_lag_2,
    avg(l_quantity) OVER (days ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS l_quantity_roll_mean_2,
    lag(l_quantity, 3) OVER days AS l_quantity_lag_3,
    avg(l_quantity) OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS l_quantity_roll_mean_3,
    lag(l_quantity, 7) OVER days AS l_quantity_lag_7,
    avg(l_quantity) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS l_quantity_roll_mean_7,
    lag(l_quantity, 14) OVER days AS l_quantity_lag_14,
    avg(l_quantity) OVER (days ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS l_quantity_roll_mean_14,
    lag(l_quantity, 28) OVER days AS l_quantity_lag_28,
    avg(l_quantity) OVER (days ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS l_quantity_roll_mean_28,
    lag(l_quantity, 60) OVER days AS l_quantity_lag_60,
    avg(l_quantity) OVER (days ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS l_quantity_roll_mean_60,
    lag(l_quantity, 91) OVER days AS l_quantity_lag_91,
    avg(l_quantity) OVER (days ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING) AS l_quantity_roll_mean_91,
    lag(l_quantity, 7) OVER days - lag(l_quantity, 1) OVER days AS target_lag_7_minus_1,
    (coalesce(sum(l_quantity) FILTER (trains) OVER months, 0) + 50 * (SELECT avg(l_quantity) FROM split WHERE trains))
        / (count(l_quantity) FILTER (trains) OVER months + 50) AS te_entity_month
FROM split
WINDOW days AS (PARTITION BY l_suppkey ORDER BY l_shipdate), months AS (PARTITION BY l_suppkey, month(l_shipdate))
