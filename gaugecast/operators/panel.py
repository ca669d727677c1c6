"""Build panels from raw reports and filter their rows."""

import datetime
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.functions.numeric import finite_or_null, is_non_constant
from gaugecast.schema import (
    STATION_DAY_KEY,
    MEASURE_COLUMNS,
    PanelSpec,
    get_existing_columns,
    quoted,
)
from gaugecast.session import estimate_partition_count, repartition_by_input_size
from gaugecast.sources.storage import materialize, materialize_bucketed

# A station name, a collection of names, or None for all stations.
StationFilter = str | Collection[str] | None


def deduplicate_station_days(
    df: DataFrame, version_col: str = "report_id"
) -> DataFrame:
    """Keep the row with the highest `version_col` per station-day. Tied rows must be exact duplicates.

    Using one `max_by` per column keeps this a hash aggregate that supports column pruning, and
    high-volume stations are partially aggregated before the shuffle.
    """
    latest_cols = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in STATION_DAY_KEY
    ]
    return df.groupBy(STATION_DAY_KEY).agg(*latest_cols)


def build_daily_panel(reports_df: DataFrame) -> DataFrame:
    """Return the measures from the latest report of each station-day.

    Most days have one report, so map-side aggregation would hold a whole input split in memory for little
    benefit. Large inputs are repartitioned first, which also spreads skewed stations by date.
    """
    measures_df = reports_df.select(
        *STATION_DAY_KEY,
        "report_id",
        *get_existing_columns(reports_df, MEASURE_COLUMNS),
    )
    return deduplicate_station_days(
        repartition_by_input_size(measures_df, *STATION_DAY_KEY)
    ).drop("report_id")


def repartition_by_station(panel: DataFrame) -> DataFrame:
    """Repartition a panel for per-station windows and aggregations, keeping partition sizes bounded."""
    return repartition_by_input_size(panel, "location")


def materialize_by_station(panel: DataFrame) -> DataFrame:
    """Materialize a panel. Large panels are bucketed by station so that later per-station steps avoid a shuffle."""
    n_buckets = estimate_partition_count(panel)
    return (
        materialize_bucketed(panel, "location", n_buckets)
        if n_buckets
        else materialize(panel)
    )


def _stable_mean(value: Column) -> Column:
    """Return a mean aggregate that has no rounding error when all values are equal."""
    return F.when(is_non_constant(value), F.avg(value)).otherwise(F.min(value))


def compute_daily_mean(reports_df: DataFrame, column: str) -> DataFrame:
    """Average `column` over all reports of each station-day."""
    return reports_df.groupBy(STATION_DAY_KEY).agg(
        _stable_mean(F.col(column)).alias(column)
    )


def records_to_panel(records_df: DataFrame, spec: PanelSpec) -> DataFrame:
    """Convert dated records to a panel by averaging the finite values of each value column per entity and day.

    Records with a null entity or date are dropped. Skewed entities are partially aggregated before
    the shuffle, and the result has at most one row per entity and day.
    """
    entity = F.col(quoted(spec.entity))
    day = F.col(quoted(spec.date)).cast("date")
    means = [
        _stable_mean(finite_or_null(F.col(quoted(name)).cast("double"))).alias(name)
        for name in spec.values
    ]
    return (
        records_df.where(entity.isNotNull() & day.isNotNull())
        .groupBy(entity, day.alias(spec.date))
        .agg(*means)
    )


def validate_unique_key(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise ValueError if `df` has duplicates on `key_cols`."""
    duplicate_key = (
        df.groupBy(*key_cols).count().where("count > 1").select(*key_cols).first()
    )
    if duplicate_key is not None:
        raise ValueError(f"More than one row has {duplicate_key.asDict()}.")


def audit_duplicate_keys(reports_df: DataFrame) -> DataFrame:
    """Return the station-days that have multiple rows. `n_versions` above 1 indicates conflicting values.

    Rows are aggregated by report, then version, then day, so no single task receives all rows of a skewed key.
    """
    measures = get_existing_columns(reports_df, MEASURE_COLUMNS)
    last_received = F.max("received_at").alias("received_at")
    per_report_df = reports_df.groupBy(*STATION_DAY_KEY, *measures, "report_id").agg(
        F.count("*").alias("n_rows"), last_received
    )
    per_version_df = per_report_df.groupBy(*STATION_DAY_KEY, *measures).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_reports"),
        F.max("report_id").alias("report_id"),
        last_received,
    )
    per_day_df = per_version_df.groupBy(STATION_DAY_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_reports").alias("n_reports"),
        F.count("*").alias("n_versions"),
        F.max("report_id").alias("latest_report_id"),
        F.datediff(F.max("received_at").cast("date"), "date").alias("max_delay_days"),
    )
    return per_day_df.where("n_rows > 1")


def lookup_station_days(df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the rows whose station-day appears in `requests_df`. Duplicate requests do not duplicate rows."""
    return df.join(
        requests_df.select(STATION_DAY_KEY).distinct(), STATION_DAY_KEY, "left_semi"
    )


def filter_by_stations(
    df: DataFrame, stations: StationFilter, day: datetime.date | str | None = None
) -> DataFrame:
    """Filter to `stations` and, optionally, a single `day`. The predicates are pushed down to the scan."""
    if stations is not None:
        df = df.where(
            F.col("location").isin(
                [stations] if isinstance(stations, str) else list(stations)
            )
        )
    return df if day is None else df.where(F.col("date") == F.lit(day).cast("date"))


def get_latest_rows(panel: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` rows per station, ranked by `recency` (1 is the most recent)."""
    recency = F.row_number().over(
        Window.partitionBy("location").orderBy(F.desc("date"))
    )
    return panel.select(
        *STATION_DAY_KEY,
        recency.alias("recency"),
        *panel.drop(*STATION_DAY_KEY).columns,
    ).where(F.col("recency") <= n)


def filter_before_cutoff(
    panel: DataFrame, cutoff: datetime.date | None, lookback_days: int | None = None
) -> DataFrame:
    """Return the rows before `cutoff`, optionally limited to `lookback_days`. The result is empty if `cutoff` is None."""
    end_date = F.lit(cutoff).cast("date")
    history_df = panel.where(F.col("date") < end_date)
    return (
        history_df
        if lookback_days is None
        else history_df.where(F.col("date") >= F.date_sub(end_date, lookback_days))
    )


def first_date(df: DataFrame) -> datetime.date | None:
    """Return the earliest date in `df`."""
    return df.agg(F.min("date")).first()[0]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(**dfs: DataFrame) -> DataFrame:
    """Apply `union_by_name`, adding a leading `source` column with each DataFrame's keyword name."""
    return union_by_name(
        *[df.select(F.lit(name).alias("source"), "*") for name, df in dfs.items()]
    )


def upsert_uploads(target_df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Upsert into `target_df`, setting each measure to its latest non-null uploaded value and inserting new days.

    `target_df` has a `merge_action` column that starts as "unchanged". It becomes "updated" when a value
    changes, or is "inserted" for a new day. Later merges preserve either status, so the upsert is idempotent.
    """
    upload_order = F.struct("file_id", "line_no")
    latest_cols = [
        F.max_by(name, F.when(F.isnotnull(name), upload_order)).alias(f"new_{name}")
        for name in MEASURE_COLUMNS
    ]
    merged_cols = {name: F.coalesce(f"new_{name}", name) for name in MEASURE_COLUMNS}
    has_changes = F.greatest(
        *[~value.eqNullSafe(F.col(name)) for name, value in merged_cols.items()]
    )
    action = F.col("merge_action")
    action = (
        F.when(action.isNull(), "inserted")
        .when(has_changes & (action == "unchanged"), "updated")
        .otherwise(action)
    )
    return (
        target_df.join(
            uploads_df.groupBy(STATION_DAY_KEY).agg(*latest_cols),
            STATION_DAY_KEY,
            "full",
        )
        .withColumns(merged_cols | {"merge_action": action})
        .select(*STATION_DAY_KEY, *MEASURE_COLUMNS, "merge_action")
    )
