-- A row for every day from each station's first to its last day with a signal.
WITH signal AS (SELECT * FROM {signal_days}),
calendar AS (
    SELECT location, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM signal GROUP BY location
)
SELECT * FROM calendar LEFT JOIN signal USING (location, date)
