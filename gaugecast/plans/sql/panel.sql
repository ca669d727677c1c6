-- The measures of the latest report of every station-day.
SELECT * EXCLUDE (report_id, received_at) FROM {finite_reports}
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY report_id DESC) = 1
