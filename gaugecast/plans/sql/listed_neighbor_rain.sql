-- Per station and date: the rain of its listed neighbours that have a row.
SELECT e.location, p.date, avg(rain) AS mean_rain, max(rain) AS max_rain, count(rain) = count(*) AS all_known
FROM {listed_edges} e JOIN {daily_rain} p ON p.location = e.neighbor
GROUP BY ALL
