-- The climate series, with non-finite values as null.
SELECT
    date,
    CASE WHEN isfinite(oni) THEN oni END AS oni,
    CASE WHEN isfinite(dmi) THEN dmi END AS dmi,
    CASE WHEN isfinite(rh) THEN rh END AS rh,
    CASE WHEN isfinite(aqi) THEN aqi END AS aqi
FROM external_series
