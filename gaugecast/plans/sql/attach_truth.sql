-- Every logged forecast with the checked totals of its delivery id.
WITH truth AS (
    SELECT lower(location) || strftime(date, '_%Y_%m_%d') AS id, count(*) AS n, avg(daily_rainfall_total_mm) AS gt
    FROM {finite_truth} GROUP BY ALL
)
SELECT forecast_id, id, pred_ens AS prediksi, coalesce(n, 0) AS n_truth, gt
FROM (SELECT *, lower(location) || strftime(date, '_%Y_%m_%d') AS id FROM {finite_forecasts})
LEFT JOIN truth USING (id)
