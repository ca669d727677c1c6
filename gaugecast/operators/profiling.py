"""Data profiling: row counts, yearly coverage and seasonal rainfall statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.operators.distributions import QUARTILES
from gaugecast.operators.ordering import get_top_n
from gaugecast.schema import STATION_DAY_KEY, RAIN, get_double_columns
from gaugecast.sources.storage import materialize

# An HLL sketch with 2^14 registers estimates distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy. Tail quantiles need higher accuracy.
QUARTILE_SKETCH_ACCURACY = 2_000
TAIL_SKETCH_ACCURACY = 20_000


def compute_overview(df: DataFrame) -> DataFrame:
    """Return a single row with the exact row, station and station-day counts and the date range."""
    station_stats_df = (
        df.groupBy(STATION_DAY_KEY)
        .count()
        .groupBy("location")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("days"),
            F.min("date").alias("first"),
            F.max("date").alias("last"),
        )
    )
    return station_stats_df.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("n_rows"),
        F.count("*").alias("n_stations"),
        F.coalesce(F.sum("days"), F.lit(0)).alias("n_station_days"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute counts, ranges and absolute sums per station and DOUBLE column.

    If `df` has no `location` column, all rows are grouped under "all".
    """
    station_col = (
        F.col("location")
        if "location" in df.columns
        else F.lit("all").alias("location")
    )
    total_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.sum(F.abs(name)).alias("sum_abs"),
        )
        for name in get_double_columns(df)
    ]
    return (
        df.groupBy(station_col)
        .agg(F.array(*total_structs).alias("totals"))
        .select("location", F.inline("totals"))
    )


def compute_availability_by_year(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows and non-null values per column for each year in the date range, including empty years."""
    count_exprs = {"n_rows": F.count("*")} | {
        f"n_{name}": F.count(name) for name in columns
    }
    yearly_df = df.groupBy(F.year("date").alias("year")).agg(
        F.struct(*[expr.alias(name) for name, expr in count_exprs.items()]).alias(
            "counts"
        )
    )
    calendar_df = yearly_df.agg(
        F.sequence(F.min("year"), F.max("year")).alias("years"),
        F.map_from_entries(F.collect_list(F.struct("year", "counts"))).alias("by_year"),
    )
    year_counts = F.try_element_at("by_year", "year")
    return calendar_df.withColumn("year", F.explode("years")).select(
        F.make_date("year", F.lit(12), F.lit(31)).alias("year_end"),
        *[F.coalesce(year_counts[name], F.lit(0)).alias(name) for name in count_exprs],
    )


def compute_mean_rain_by_month(panel: DataFrame) -> DataFrame:
    """Compute mean daily rainfall per calendar month across all stations and years."""
    return panel.groupBy(F.month("date").alias("month")).agg(
        F.count(RAIN).alias("n_values"), F.avg(RAIN).alias("mean_rain")
    )


def get_top_stations_by_row_count(
    station_counts_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the top `n` stations by `station_rows`, with their rank in `station_rank`."""
    return get_top_n(
        station_counts_df, [F.desc("station_rows"), "location"], n, "station_rank"
    )


def compute_top_station_monthly_totals(panel: DataFrame, n: int = 5) -> DataFrame:
    """Compute monthly rainfall totals for the top `n` stations by row count. Months without values total 0."""
    monthly_df = materialize(
        panel.groupBy("location", F.trunc("date", "month").alias("month")).agg(
            F.count("*").alias("rows"), F.sum(RAIN).alias("total_mm")
        )
    )
    station_stats_df = monthly_df.groupBy("location").agg(
        F.sum("rows").alias("station_rows"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    )
    top_stations_df = (
        monthly_df.join(
            F.broadcast(get_top_stations_by_row_count(station_stats_df, n)), "location"
        )
        .groupBy("location", "station_rank", "station_rows", "first", "last")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "total_mm"))).alias(
                "by_month"
            )
        )
    )
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    return top_stations_df.withColumn("month", months).select(
        "location",
        F.last_day("month").alias("month_end"),
        "station_rank",
        "station_rows",
        F.coalesce(F.try_element_at("by_month", "month"), F.lit(0.0)).alias("total_mm"),
    )


def compute_approx_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact count and range and approximate distinct count and quartiles in one pass."""

    def build_stats_struct(name: str) -> Column:
        value = F.col(name) + 0.0
        hll_sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SKETCH_BITS
        )
        quartiles = F.percentile_approx(
            value, list(QUARTILES.values()), QUARTILE_SKETCH_ACCURACY
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            F.hll_sketch_estimate(hll_sketch).alias("n_distinct"),
            F.min(value).alias("min_value"),
            *[quartiles[i].alias(quartile) for i, quartile in enumerate(QUARTILES)],
            F.max(value).alias("max_value"),
        )

    return df.agg(F.array(*map(build_stats_struct, columns)).alias("profiles")).select(
        F.inline("profiles")
    )


def compute_approx_rain_quantiles_by_month(
    panel: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the count, approximate quantiles and maximum of non-null rainfall per calendar month."""
    approx_quantiles = F.percentile_approx(
        RAIN, list(probabilities.values()), TAIL_SKETCH_ACCURACY
    )
    return (
        panel.where(F.isnotnull(RAIN))
        .groupBy(F.month("date").alias("month"))
        .agg(
            F.count("*").alias("n_values"),
            *[approx_quantiles[i].alias(name) for i, name in enumerate(probabilities)],
            F.max(RAIN).alias("max_value"),
        )
    )
