-- Every two successive reported dates of a station that are two or more days apart.
SELECT location, date AS prev_date,
    lead(date) OVER (PARTITION BY location ORDER BY date) AS next_date,
    (next_date - date)::INT AS gap_days
FROM (SELECT DISTINCT location, date FROM observations)
QUALIFY gap_days >= 2
