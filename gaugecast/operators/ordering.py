"""Global running totals and ranks that avoid sorting the whole table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.sources.storage import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `<column>_so_far` (including the current row) and `<column>_total` within each group of `by`.

    `order_by` must be unique within a group, and neither `by` nor `columns` may be null. Rows are
    range-partitioned and summed in parallel; only the partition totals are combined in one task. The
    partitions are materialized so that task retries see the same boundaries.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*by).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*by, "_range")
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *by,
            "_range",
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in columns
            ],
            *[F.sum(name).over(full_window).alias(f"{name}_total") for name in columns],
        )
    )
    partition_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in columns
    }
    return (
        partitioned_df.join(offsets_df, [*by, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as `output_col`. `order_by` must be unique."""
    numbered_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), order_by, ["_row"]
    )
    return numbered_df.select(
        *df.columns, F.col("_row_so_far").cast("int").alias(output_col)
    )


def get_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows by `order_by`, ranked from 1 in `rank_col`. Each task keeps only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )
