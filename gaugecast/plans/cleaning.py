"""Jobs that fill date gaps and impute missing measures."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.models.imputation import MedianImputer
from gaugecast.operators.cleaning import clean, build_imputation_report, has_any_measure
from gaugecast.operators.gaps import audit_gaps, insert_missing_days, pad_years
from gaugecast.operators.panel import (
    repartition_by_station,
    build_daily_panel,
    union_with_source,
)
from gaugecast.plans.inputs import read_future_panel, read_panel
from gaugecast.schema import STATION_DAY_KEY, MEASURE_COLUMNS, WEATHER_COLUMNS
from gaugecast.session import run_concurrently, create_small_dataframe
from gaugecast.sources.storage import (
    frees_scratch,
    materialize,
    resolve_output_dir,
    materialize_parquet,
    write_table,
    write_tables,
)
from gaugecast.sources.tables import read_table

log = logging.getLogger(__name__)


@frees_scratch
def clean_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "observations",
) -> DataFrame:
    """Build a gap-free daily panel from raw reports, imputing temperature, wind and peak rainfall.

    Daily rainfall is never imputed. `table` may also be "future_observations". Writes `dropped_rows`,
    the number of station-days with no measures. The count uses the same materialized panel as the
    cleaning step, so it stays consistent with the result across task and stage retries.
    """
    panel = materialize_parquet(build_daily_panel(read_table(spark, input_dir, table)))
    cleaned_df, n_dropped = run_concurrently(
        spark, lambda: clean(panel), panel.where(~has_any_measure(panel)).count
    )
    log.info("Dropped %d station-days of %s that had no signal.", n_dropped, table)
    write_tables(
        resolve_output_dir(spark, output_dir),
        dropped_rows=create_small_dataframe(spark, [[n_dropped]], "no_signal bigint"),
    )
    return cleaned_df


def cleaning_fill_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each cleaned temperature and wind series was observed, and how the rest was imputed."""
    return build_imputation_report(repartition_by_station(read_panel(spark, input_dir)))


def gap_repair(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each station for missing days, insert them, and re-audit the written result.

    Writes `repaired_panel` and `stations_with_gaps`, the latter sorted by descending gap count.
    """
    output_path = resolve_output_dir(spark, output_dir)
    panel = read_panel(spark, input_dir)
    repaired_df = write_table(
        insert_missing_days(panel), f"{output_path}/repaired_panel"
    )
    gaps_before_df = materialize(audit_gaps(repaired_df.where("NOT is_added")))
    write_tables(
        output_path,
        stations_with_gaps=gaps_before_df.where("num_gaps > 0").orderBy(
            F.desc("num_gaps"), "location"
        ),
    )
    day_counts_df = repaired_df.groupBy("location").agg(
        F.count_if(~F.col("is_added")).alias("days_observed"),
        F.count_if("is_added").alias("days_added"),
    )
    gaps_after_df = audit_gaps(repaired_df).select(
        "location", F.col("num_gaps").alias("gaps_after")
    )
    return gaps_before_df.join(day_counts_df, "location").join(
        gaps_after_df, "location"
    )


def pad_station_years(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pad every observed station-year to a full calendar year, so that years can be compared day by day."""
    return pad_years(repartition_by_station(read_panel(spark, input_dir))).select(
        *STATION_DAY_KEY, "year", "doy", "is_added", *MEASURE_COLUMNS
    )


@frees_scratch
def impute_station_medians(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit per-station and global medians on historical data, and use them to impute historical and future rows."""
    history_df = materialize(
        read_panel(spark, input_dir).select(*STATION_DAY_KEY, *WEATHER_COLUMNS)
    )
    combined_df = union_with_source(
        history=history_df, future=read_future_panel(spark, input_dir)
    )
    n_missing = sum(F.isnull(name).cast("int") for name in WEATHER_COLUMNS)
    imputed_df = (
        MedianImputer()
        .fit(history_df)
        .transform(combined_df.withColumn("n_filled", n_missing))
    )
    return imputed_df.withColumn("n_filled", F.col("n_filled") - n_missing)
