-- The latest report of every station-day.
SELECT location, date, * EXCLUDE (location, date, received_at) FROM {finite_reports}
QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY report_id DESC) = 1
