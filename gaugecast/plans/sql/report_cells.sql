-- Every measure of every history and future report, one to a row.
SELECT 'observations' AS source, location, date, column_name, x
FROM {finite_reports}
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (report_id, location, date, received_at))))
UNION ALL
SELECT 'future_observations' AS source, location, date, column_name, x
FROM {finite_future_reports}
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (report_id, location, date))))
