"""Exact distribution statistics for entire columns.

All statistics are derived from `value_counts`, a single pass with map-side aggregation. Gauges report
to one decimal place, so cardinality is usually low, but nothing here relies on that.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.numeric import is_non_constant
from gaugecast.operators.ordering import with_running_totals
from gaugecast.schema import quoted
from gaugecast.session import create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Values within this tolerance of a box plot fence are not outliers.
FENCE_TOLERANCE = 1e-9

# The kernel is below 1e-31 of its peak beyond this many bandwidths.
KERNEL_CUTOFF = 12
# Binning values at this resolution changes any density by less than 0.03%.
CELLS_PER_BANDWIDTH = 256


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows (`n`) for each `column_name` and `value`, including nulls."""
    unpivoted_df = df.unpivot(
        list(by), list(map(quoted, columns)), "column_name", "value"
    )
    return unpivoted_df.groupBy(*by, "column_name", "value").agg(
        F.count("*").alias("n")
    )


def _interpolated_quantile(probability: float) -> Column:
    """Return an aggregate for the linearly interpolated quantile of value counts with running totals."""
    position = probability * (F.col("n_total") - 1)
    lower, upper = (
        F.min(F.when(F.col("n_so_far") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def compute_quantiles(
    counts_df: DataFrame, probabilities: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact quantiles from `value_counts`, named by the keys of `probabilities`. All-null columns are omitted."""
    group_cols = [*by, "column_name"]
    cumulative_df = with_running_totals(
        counts_df.where("value IS NOT NULL"), ["value"], ["n"], group_cols
    )
    return cumulative_df.groupBy(group_cols).agg(
        *[_interpolated_quantile(p).alias(name) for name, p in probabilities.items()]
    )


def compute_summary_stats(
    counts_df: DataFrame,
    probabilities: Mapping[str, float] = QUARTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, null percentage, mean, sample standard deviation, range and exact quantiles from `value_counts`."""
    group_cols = [*by, "column_name"]
    value = F.col("value")
    n = F.col("n")
    weighted_df = counts_df.withColumns(
        {
            "n_rows": n,
            "n": F.when(value.isNull(), 0).otherwise(n),
            "amount": F.coalesce(value * n, F.lit(0.0)),
        }
    )
    cumulative_df = with_running_totals(
        weighted_df, ["value"], ["n", "amount"], group_cols
    )
    mean = F.try_divide("amount_total", "n_total")
    n_rows, n_values = F.sum("n_rows"), F.sum(n)
    sum_squares = F.when(
        is_non_constant(value), F.sum(n * (value - mean) ** 2)
    ).otherwise(0.0)
    return cumulative_df.groupBy(group_cols).agg(
        n_rows.alias("n_rows"),
        n_values.alias("n_values"),
        F.try_divide(100.0 * (n_rows - n_values), n_rows).alias("null_pct"),
        F.max(mean).alias("mean_value"),
        F.when(n_values > 1, F.sqrt(sum_squares / (n_values - 1))).alias("std_value"),
        F.min(value).alias("min_value"),
        *[_interpolated_quantile(p).alias(name) for name, p in probabilities.items()],
        F.max(value).alias("max_value"),
    )


def compute_histogram(counts_df: DataFrame, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram, including empty bins, from one column's materialized `value_counts`.

    The last bin includes the maximum. A constant column is given a range of one unit.
    """
    spark = counts_df.sparkSession
    counts_df = counts_df.where("value IS NOT NULL")
    low, high = counts_df.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_small_dataframe(
            spark, [], "bin int, lower_edge double, upper_edge double, n_values bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_expr = F.least(
        F.floor(bins * (F.col("value") - low) / (high - low)), F.lit(bins - 1)
    )
    binned_df = counts_df.select(bin_expr.alias("bin"), "n").union(
        spark.range(0, bins, 1, 1).select("id", F.lit(0))
    )
    bin_index = F.col("bin")
    return (
        binned_df.groupBy(bin_index.cast("int").alias("bin"))
        .agg(F.sum("n").alias("n_values"))
        .select(
            "bin",
            (low + bin_index * (high - low) / bins).alias("lower_edge"),
            (low + (bin_index + 1) * (high - low) / bins).alias("upper_edge"),
            "n_values",
        )
    )


def compute_boxplot_stats(
    counts_df: DataFrame, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts from one column's materialized `value_counts`."""
    quartiles = compute_quantiles(counts_df, QUARTILES).first()
    q25, q50, q75 = (
        F.lit(quartiles[name] if quartiles else None).cast("double")
        for name in QUARTILES
    )
    value = F.col("value")
    fence_offset = iqr_multiplier * (q75 - q25)
    is_low = value < q25 - fence_offset - FENCE_TOLERANCE
    is_high = value > q75 + fence_offset + FENCE_TOLERANCE
    inlier_value = F.when(~is_low & ~is_high, value)

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return counts_df.agg(
        count_where(value.isNotNull()).alias("n_values"),
        q25.alias("q25"),
        q50.alias("q50"),
        q75.alias("q75"),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        count_where(is_low).alias("n_low_outliers"),
        count_where(is_high).alias("n_high_outliers"),
        F.max(value).alias("max_value"),
    )


def compute_kde(counts_df: DataFrame, n_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth from one column's materialized `value_counts`.

    The grid spans the minimum to the maximum value. Values are grouped into narrow bins, and each
    bin contributes only to grid points within the kernel cutoff.
    """
    spark = counts_df.sparkSession
    counts_df = counts_df.where("value IS NOT NULL")
    value, n = F.col("value"), F.col("n")
    low, high, n_values, total = counts_df.agg(
        F.min(value), F.max(value), F.sum(n), F.sum(value * n)
    ).first()
    if low == high:
        return create_small_dataframe(
            spark, [], "grid_index int, x double, bandwidth double, density double"
        )
    sum_squares = counts_df.agg(F.sum(n * (value - total / n_values) ** 2)).first()[0]
    bandwidth = math.sqrt(sum_squares / (n_values - 1)) * n_values**-0.2
    step = (high - low) / (n_points - 1)

    binned_df = counts_df.groupBy(
        F.floor((value - low) / bandwidth * CELLS_PER_BANDWIDTH)
    ).agg((F.sum(value * n) / F.sum(n)).alias("value"), F.sum(n).alias("n"))
    nearest_index = F.round((value - low) / step).cast("int")
    radius = math.ceil(KERNEL_CUTOFF * bandwidth / step)
    support_indices = F.sequence(
        F.greatest(nearest_index - radius, F.lit(0)),
        F.least(nearest_index + radius, F.lit(n_points - 1)),
    )
    grid_index = F.col("grid_index")
    x = F.when(grid_index == n_points - 1, high).otherwise(low + grid_index * step)
    kernels_df = binned_df.withColumn("grid_index", F.explode(support_indices)).select(
        grid_index, (n * F.exp(-0.5 * ((x - value) / bandwidth) ** 2)).alias("mass")
    )
    grid_df = spark.range(0, n_points, 1, 1).select(F.col("id").cast("int"), F.lit(0.0))
    return (
        kernels_df.union(grid_df)
        .groupBy(grid_index)
        .agg(
            (F.sum("mass") / (n_values * bandwidth * math.sqrt(math.tau))).alias(
                "density"
            )
        )
        .select(
            grid_index, x.alias("x"), F.lit(bandwidth).alias("bandwidth"), "density"
        )
    )
