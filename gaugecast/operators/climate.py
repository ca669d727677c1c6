"""Year-over-year rainfall statistics per station, and joins to the climate series shared by all stations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.functions.numeric import pearson_corr
from gaugecast.operators.panel import validate_unique_key
from gaugecast.schema import RAIN, WET_THRESHOLD_MM


def make_climate_joiner(climate_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that left-joins `climate_df` on date. Raise ValueError if it has duplicate dates.

    The check runs once. It also guarantees at most one row per day, so the series can be broadcast to avoid a shuffle.
    """
    validate_unique_key(climate_df, ["date"])
    return lambda df: df.join(F.broadcast(climate_df), "date", "left")


def with_climate_series(df: DataFrame, climate_df: DataFrame) -> DataFrame:
    """Join `climate_df` to `df` on date using `make_climate_joiner`."""
    return make_climate_joiner(climate_df)(df)


def monthly_totals(panel: DataFrame) -> DataFrame:
    """Aggregate reported, measured and wet day counts, and total and maximum rain, per station and month."""
    return panel.groupBy("location", F.last_day("date").alias("month_end")).agg(
        F.count("*").cast("int").alias("n_days"),
        F.count(RAIN).cast("int").alias("n_values"),
        F.count_if(F.col(RAIN) > WET_THRESHOLD_MM).cast("int").alias("wet_days"),
        F.coalesce(F.sum(RAIN), F.lit(0.0)).alias("total_mm"),
        F.max(RAIN).alias("max_mm"),
    )


def correlate_wet_days(panel: DataFrame, wet_threshold: float = 0.0) -> DataFrame:
    """Correlate wet-day flags, aligned by day of year, for each pair of years at a station.

    Missing days count as dry, so each year reduces to a set of wet days and the correlation follows
    from the two set sizes and their intersection. The number of years per station is small enough to collect.
    """
    yearly_df = panel.groupBy("location", F.year("date").alias("year")).agg(
        F.collect_list(F.when(F.col(RAIN) > wet_threshold, F.dayofyear("date"))).alias(
            "wet"
        )
    )
    days_in_year = F.dayofyear(F.make_date("year", F.lit(12), F.lit(31)))
    year_struct = F.struct("year", "wet", days_in_year.alias("length"))
    prior_years_window = (
        Window.partitionBy("location")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    pairs_df = (
        yearly_df.select(
            "location",
            year_struct.alias("b"),
            F.collect_list(year_struct).over(prior_years_window).alias("earlier"),
        )
        .select("location", F.explode("earlier").alias("a"), "b")
        .withColumn("n_days", F.least("a.length", "b.length"))
    )
    n = F.col("n_days")

    def count_in_range(days: Column) -> Column:
        return (F.size(days) - F.array_contains(days, n + 1).cast("int")).cast("double")

    n_a = count_in_range(F.col("a.wet"))
    n_b = count_in_range(F.col("b.wet"))
    n_both = F.size(F.array_intersect("a.wet", "b.wet"))
    return pairs_df.select(
        "location",
        F.col("a.year").alias("year_a"),
        F.col("b.year").alias("year_b"),
        "n_days",
        F.try_divide(
            n * n_both - n_a * n_b, F.sqrt(n_a * (n - n_a) * n_b * (n - n_b))
        ).alias("r"),
    )


def extremes_by_year(panel: DataFrame, probability: float = 0.95) -> DataFrame:
    """Return the count and maximum rain of days at or above the station's rain quantile, per station and year."""
    threshold = F.percentile(RAIN, probability).over(Window.partitionBy("location"))
    return (
        panel.where(F.isnotnull(RAIN))
        .withColumn("threshold", threshold)
        .where(F.col(RAIN) >= F.col("threshold"))
        .groupBy("location", F.year("date").alias("year"))
        .agg(
            F.max("threshold").alias("threshold"),
            F.count("*").alias("extreme_count"),
            F.max(RAIN).alias("extreme_max"),
        )
    )


def extreme_autocorrelation(extremes_df: DataFrame) -> DataFrame:
    """Compute the lag-1 autocorrelation of `extremes_by_year` per station, skipping years without an extreme."""
    metric_cols = ("extreme_count", "extreme_max")
    year_window = Window.partitionBy("location").orderBy("year")
    return (
        extremes_df.withColumns(
            {f"previous_{name}": F.lag(name).over(year_window) for name in metric_cols}
        )
        .groupBy("location")
        .agg(
            *[
                pearson_corr(F.col(name), F.col(f"previous_{name}")).alias(
                    f"{name}_corr"
                )
                for name in metric_cols
            ],
            F.count("*").alias("n_years"),
        )
        .where("n_years >= 2")
    )
