-- The correlation of the wet days of every two years of a station.
WITH flags AS (
    SELECT location, year, doy, coalesce(daily_rainfall_total_mm > 0, false)::INT AS wet FROM {pad_station_years}
)
SELECT a.location, a.year AS year_a, b.year AS year_b, count(*)::INT AS n_days,
    CASE WHEN min(a.wet) < max(a.wet) AND min(b.wet) < max(b.wet) THEN corr(a.wet, b.wet) END AS r
FROM flags a JOIN flags b ON a.location = b.location AND a.doy = b.doy AND a.year < b.year
GROUP BY ALL
