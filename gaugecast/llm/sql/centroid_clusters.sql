-- Three rounds of k-means with 16 centroids on integer points, then every vector's final cluster.
WITH RECURSIVE points AS (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids AS (
    SELECT 0 AS step, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INTEGER AS cluster, point AS centre
    FROM points QUALIFY cluster < 16
    UNION ALL
    SELECT step + 1, cluster, coalesce(mean, centre)
    FROM centroids LEFT JOIN (
        SELECT cluster, list((total - (total % n + n) % n) // n ORDER BY axis) AS mean
        FROM (
            SELECT cluster, axis, sum(point[axis])::BIGINT AS total, count(*) AS n
            FROM (
                SELECT cluster, point FROM points, centroids
                QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY
                    list_sum([(x[1] - x[2]) * (x[1] - x[2]) FOR x IN list_zip(point, centre)]), cluster) = 1
            ), range(1, 65) AS axes(axis)
            GROUP BY cluster, axis
        ) GROUP BY cluster
    ) USING (cluster)
    WHERE step < 3
), assigned AS (
    SELECT vec_id, cluster, centre,
        list_sum([(x[1] - x[2]) * (x[1] - x[2]) FOR x IN list_zip(point, centre)])::BIGINT AS distance
    FROM points, centroids WHERE step = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM assigned
