-- The 91 days before the first future date, and the future rows.
SELECT location, date, 'history' AS source, * EXCLUDE (location, date) FROM {panel}
WHERE (SELECT min(date) FROM future_observations) - date BETWEEN 1 AND 91
UNION ALL BY NAME
SELECT 'future' AS source, * FROM {future_panel}
