-- Each station's gaps, and the days that repairing them adds.
WITH gaps AS (
    SELECT location, count(*) AS num_gaps, max(gap_days) AS max_gap_days,
        list(prev_date || ' → ' || next_date || ' (' || gap_days || ' days)' ORDER BY prev_date) AS texts
    FROM {stream_gap_audit} GROUP BY location
),
spans AS (
    SELECT location, count(DISTINCT date) AS days_observed, max(date) - min(date) + 1 AS span
    FROM observations GROUP BY location
)
SELECT location, coalesce(num_gaps, 0) AS num_gaps, coalesce(max_gap_days, 0) AS max_gap_days,
    coalesce(array_to_string(texts[1:5], '; '), '') AS examples,
    days_observed, span - days_observed AS days_added, 0::BIGINT AS gaps_after
FROM spans LEFT JOIN gaps USING (location)
