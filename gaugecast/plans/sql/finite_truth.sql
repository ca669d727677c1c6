-- Every checked total, with non-finite values as null.
SELECT
    location, date,
    CASE WHEN isfinite(daily_rainfall_total_mm) THEN daily_rainfall_total_mm END AS daily_rainfall_total_mm
FROM ground_truth
