-- Every station's monthly forecast errors against the checked totals.
WITH truths AS (
    SELECT lower(location) AS station, date, avg(daily_rainfall_total_mm) AS truth FROM {finite_truth} GROUP BY ALL
)
SELECT station, last_day(date) AS month_end, count(*) AS n_forecasts, count(truth) AS n_scored,
    avg(pred_ens - truth) AS bias, avg(abs(pred_ens - truth)) AS mae, sqrt(avg((pred_ens - truth) ** 2)) AS rmse
FROM (SELECT lower(location) AS station, date, pred_ens FROM {finite_forecasts} WHERE pred_ens IS NOT NULL)
LEFT JOIN truths USING (station, date) GROUP BY ALL
