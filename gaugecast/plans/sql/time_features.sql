-- The date features of every report.
SELECT report_id, location, calendar.*,
    1 / (1 + exp(5 - 10 * (date - min(date) OVER ()) / nullif(max(date) OVER () - min(date) OVER (), 0)))
        AS time_sigmoid
FROM observations JOIN {calendar_features} calendar USING (date)
