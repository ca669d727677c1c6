-- The latest logged forecasts in the delivery format.
SELECT location, date, lower(location) || strftime(date, '_%Y_%m_%d') AS id,
    year(date)::INT AS tahun, month(date)::INT AS bulan, day(date)::INT AS hari, pred_ens AS prediksi
FROM {latest_forecasts}
