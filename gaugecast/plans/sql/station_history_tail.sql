-- Each station's latest 91 rows.
SELECT location, date, row_number() OVER (PARTITION BY location ORDER BY date DESC)::INT AS recency,
    * EXCLUDE (location, date)
FROM {panel} QUALIFY recency <= 91
