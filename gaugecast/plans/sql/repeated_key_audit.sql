-- The station-days that were reported more than once.
SELECT location, date, count(*) AS n_rows, count(DISTINCT report_id) AS n_reports,
    count(DISTINCT [
        daily_rainfall_total_mm,
        mean_temperature_c,
        maximum_temperature_c,
        minimum_temperature_c,
        mean_wind_speed_kmh,
        max_wind_speed_kmh,
        highest_30_min_rainfall_mm,
        highest_60_min_rainfall_mm,
        highest_120_min_rainfall_mm
    ]) AS n_versions,
    max(report_id) AS latest_report_id, (max(received_at)::DATE - date)::INT AS max_delay_days
FROM {finite_reports} GROUP BY location, date HAVING count(*) > 1
