"""Sample and class weights that upweight rare heavy rainfall and wet days during training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugecast.schema import LABEL
from gaugecast.sources.storage import materialize

# Per-station upper-tail quantiles, and the sample weight of a day above each one,
# for global models and per-station models respectively.
TAIL_QUANTILES = {"q90": 0.9, "q95": 0.95, "q99": 0.99, "q995": 0.995, "q999": 0.999}
GLOBAL_TAIL_WEIGHTS = (3, 5, 7, 9, 11)
STATION_TAIL_WEIGHTS = (2, 4, 6, 8, 10)


def _tail() -> Column:
    return F.percentile(LABEL, list(TAIL_QUANTILES.values()))


def compute_tail_quantiles(df: DataFrame) -> DataFrame:
    """Compute each station's row count and the exact tail quantiles and maximum of its label."""
    quantiles = _tail()
    return df.groupBy("location").agg(
        F.count("*").alias("n_rows"),
        *[quantiles[i].alias(name) for i, name in enumerate(TAIL_QUANTILES)],
        F.max(LABEL).alias("max_value"),
    )


def with_tail_weights(df: DataFrame) -> DataFrame:
    """Add `global_weight` and `station_weight` based on the highest tail quantile that the label exceeds."""
    tier = sum(
        (F.col(LABEL) > F.col("_tail")[i]).cast("int")
        for i in range(len(TAIL_QUANTILES))
    )

    def get_weight(tier_weights: Sequence[int]) -> Column:
        return F.coalesce(F.get(F.lit(list(tier_weights)), tier - 1), F.lit(1))

    return (
        df.withColumn("_tail", _tail().over(Window.partitionBy("location")))
        .withColumns(
            {
                "global_weight": get_weight(GLOBAL_TAIL_WEIGHTS),
                "station_weight": get_weight(STATION_TAIL_WEIGHTS),
            }
        )
        .drop("_tail")
    )


def dry_to_wet_ratio(window: WindowSpec | None = None) -> Column:
    """Return the class-balancing ratio of dry to wet rows in a group or window, or null if none are wet."""
    n_rows, n_wet = F.count("is_wet"), F.sum("is_wet")
    if window is not None:
        n_rows = n_rows.over(window)
        n_wet = n_wet.over(window)
    return F.try_divide(n_rows - n_wet, n_wet)


def compute_wet_class_weights(df: DataFrame) -> DataFrame:
    """Compute dry and wet row counts per station, with the per-station and global wet class weights."""
    station_stats_df = materialize(
        df.groupBy("location").agg(
            F.count_if(F.col("is_wet") == 0).alias("n_dry"),
            F.sum("is_wet").alias("n_wet"),
            dry_to_wet_ratio().alias("station_wet_weight"),
        )
    )
    global_weight = station_stats_df.agg(
        F.try_divide(F.sum("n_dry"), F.sum("n_wet"))
    ).first()[0]
    return station_stats_df.withColumn(
        "global_wet_weight", F.lit(global_weight).cast("double")
    )
