-- The measures of the latest report of every station-day to forecast.
SELECT * EXCLUDE (report_id) FROM {finite_future_reports}
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY report_id DESC) = 1
