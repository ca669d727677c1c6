"""k-means clustering in exact integer arithmetic, using Spark expressions with literal centroids.

Integer sums do not depend on evaluation order, so results are reproducible across Spark clusters and
task retries. Each iteration is a single scan in which a task emits only one row of partial sums per centroid.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.sources.storage import materialize_parquet


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int = 64, scale: int = 64
) -> DataFrame:
    """Return `vec_id` and `point`, the `embedding` with each component x quantized to floor(`scale` * x).

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped.
    Duplicate rows and null ids are kept, and other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    # Spark sorts NaN above infinity, so checking the min and max covers every component.
    is_finite = (F.array_min(vector) > float("-inf")) & (
        F.array_max(vector) < float("inf")
    )
    is_complete = (F.size(vector) == dimensions) & (
        F.size(F.array_compact(vector)) == dimensions
    )
    point = F.transform(vector, lambda component: F.floor(scale * component))
    return embeddings.where(is_complete & is_finite).select(
        F.col("vec_id").cast("long"), point.alias("point")
    )


def _squared_distance(left: Column, right: Column) -> Column:
    diffs = F.zip_with(left, right, lambda x, y: x - y)
    return F.aggregate(
        diffs, F.lit(0).cast("long"), lambda acc, diff: acc + diff * diff
    )


@dataclass(frozen=True)
class Centroids:
    """Integer cluster centroids, indexed by zero-based cluster id."""

    centres: tuple[tuple[int, ...], ...]

    @classmethod
    def drawn_from(cls, points: DataFrame, n_clusters: int, seed: int) -> "Centroids":
        """Initialize centroids from the first `n_clusters` points ordered by the SHA-256 of `<seed>:<vec_id>`.

        All points are used if there are fewer. Duplicate ids are ordered by `point`, and null ids sort last.
        """
        sample_key = F.sha2(
            F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
        )
        sample_df = (
            points.withColumn("draw", sample_key)
            .orderBy(F.asc_nulls_last("draw"), "point")
            .limit(n_clusters)
        )
        return cls(tuple(tuple(row.point) for row in sample_df.collect()))

    def literal(self) -> Column:
        """Return the centroids as a literal array of arrays."""
        array_exprs = (
            f"array({', '.join(f'{value}L' for value in centroid)})"
            for centroid in self.centres
        )
        return F.expr(f"array({', '.join(array_exprs)})").cast("array<array<long>>")

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's nearest `cluster` and its squared `distance`, breaking ties by lowest cluster id."""

        def build_candidate(centroid: Column, cluster_id: Column) -> Column:
            return F.struct(
                _squared_distance(F.col("point"), centroid).alias("distance"),
                cluster_id.alias("cluster"),
            )

        # Use the `inline` generator so the nearest-centroid search is evaluated once for both fields.
        nearest = F.inline(
            F.array(F.array_min(F.transform(self.literal(), build_candidate)))
        )
        return points.drop("distance", "cluster").select("*", nearest)

    def moved(self, points: DataFrame) -> "Centroids":
        """Return centroids updated to the floored mean of their points. Empty clusters keep their centroid."""
        sums = F.expr(
            f"array({', '.join(f'sum(point[{axis}])' for axis in range(len(self.centres[0])))})"
        )
        cluster_stats = (
            self.assign(points).groupBy("cluster").agg(F.count("*"), sums).collect()
        )
        means = {
            cluster_id: tuple(total // count for total in column_sums)
            for cluster_id, count, column_sums in cluster_stats
        }
        return Centroids(
            tuple(
                means.get(cluster_id, centroid)
                for cluster_id, centroid in enumerate(self.centres)
            )
        )


def fit_centroids(
    points: DataFrame, n_clusters: int = 16, max_iter: int = 3, seed: int = 1
) -> Centroids:
    """Fit centroids to the output of `quantize_embeddings`, stopping at convergence or after `max_iter` iterations."""
    centroids = Centroids.drawn_from(points, n_clusters, seed)
    prev_centroids = Centroids(())
    for _ in range(max_iter):
        if centroids != prev_centroids:
            centroids, prev_centroids = centroids.moved(points), centroids
    return centroids


def cluster_vectors(
    embeddings: DataFrame,
    n_clusters: int = 16,
    max_iter: int = 3,
    seed: int = 1,
    dimensions: int = 64,
    scale: int = 64,
) -> DataFrame:
    """Cluster embeddings with k-means and return one row per output row of `quantize_embeddings`.

    The columns are `vec_id`, `cluster`, `distance`, `cluster_inertia`, `inertia` and the final `centroid`.
    `cluster_inertia` is the sum of squared distances within the row's cluster, and `inertia` is the sum
    over all rows. Duplicate rows count once per occurrence, and input with no valid vectors produces no
    rows. Choose `scale` so that the inertia fits in 63 bits; in ANSI mode, overflow fails the job.
    """
    points = quantize_embeddings(embeddings, dimensions, scale)
    centroids = fit_centroids(points, n_clusters, max_iter, seed)
    assigned_df = materialize_parquet(
        centroids.assign(points).select("vec_id", "cluster", "distance")
    )
    inertias = dict(assigned_df.groupBy("cluster").agg(F.sum("distance")).collect())
    inertia_array = F.lit(
        [inertias.get(cluster_id, 0) for cluster_id in range(len(centroids.centres))]
    ).cast("array<long>")
    return assigned_df.withColumns(
        {
            "cluster_inertia": F.get(inertia_array, "cluster"),
            "inertia": F.lit(str(sum(inertias.values()))).cast("long"),
            "centroid": F.get(centroids.literal(), "cluster"),
        }
    )
