"""Input readers shared by the batch jobs."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.operators.climate import with_climate_series
from gaugecast.operators.panel import repartition_by_station, build_daily_panel
from gaugecast.operators.splits import build_labelled_rows, with_holdout
from gaugecast.schema import STATION_DAY_KEY, RAIN
from gaugecast.sources.tables import read_table


def read_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read historical observations, deduplicated to the latest report per station-day."""
    return build_daily_panel(read_table(spark, input_dir, "observations"))


def read_rain_panel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the panel with only its key and rainfall columns."""
    return read_panel(spark, input_dir).select(*STATION_DAY_KEY, RAIN)


def _with_optional_climate(
    df: DataFrame, input_dir: str, include_climate: bool
) -> DataFrame:
    return (
        with_climate_series(
            df, read_table(df.sparkSession, input_dir, "external_series")
        )
        if include_climate
        else df
    )


def read_future_panel(
    spark: SparkSession, input_dir: str, include_climate: bool = False
) -> DataFrame:
    """Read the latest report for each station-day to forecast, optionally joining the climate series by date."""
    return _with_optional_climate(
        build_daily_panel(read_table(spark, input_dir, "future_observations")),
        input_dir,
        include_climate,
    )


def read_labelled_rows(
    spark: SparkSession, input_dir: str, include_climate: bool = False
) -> DataFrame:
    """Read all labelled rows eligible for training, optionally joining the climate series by date."""
    return _with_optional_climate(
        build_labelled_rows(read_panel(spark, input_dir)), input_dir, include_climate
    )


def read_holdout_split(
    spark: SparkSession, input_dir: str, include_climate: bool = False
) -> DataFrame:
    """Read the labelled rows, with a `role` marking each station's last 24 months as validation."""
    return with_holdout(
        repartition_by_station(read_labelled_rows(spark, input_dir, include_climate))
    ).drop("cutoff")
