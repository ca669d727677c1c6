-- The distinct neighbours that the register lists for each station.
SELECT DISTINCT location, neighbor
FROM (SELECT location, unnest(nearby) AS neighbor FROM stations)
WHERE neighbor IS NOT NULL
