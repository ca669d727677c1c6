-- Precision, recall and F1 of the wet-day calls.
WITH calls AS (
    SELECT y_true > 1 AS wet, p_wet > 0.5 AS said_wet FROM {finite_forecasts} WHERE p_wet + y_true IS NOT NULL
),
counts AS (
    SELECT label, count(*) FILTER (wet = side AND said_wet = side) AS hits, count(*) FILTER (said_wet = side) AS said,
        count(*) FILTER (wet = side) AS support, coalesce(avg((wet = said_wet)::INT), 0) AS accuracy
    FROM (VALUES ('dry', false), ('wet', true)) sides(label, side) LEFT JOIN calls ON true GROUP BY label
),
classes AS (
    SELECT label, coalesce(hits / nullif(said, 0), 0) AS class_precision,
        coalesce(hits / nullif(support, 0), 0) AS class_recall,
        coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS f1,
        support, accuracy
    FROM counts
)
SELECT * FROM classes
UNION ALL
SELECT 'macro', avg(class_precision), avg(class_recall), avg(f1), sum(support)::BIGINT, max(accuracy) FROM classes
UNION ALL
SELECT 'weighted', sum(class_precision * support) / greatest(sum(support), 1),
    sum(class_recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
    sum(support)::BIGINT, max(accuracy)
FROM classes
