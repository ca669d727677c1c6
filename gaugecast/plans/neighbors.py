"""Jobs that build the station neighbour graph and derive features from neighbouring stations' rainfall."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.operators.correlation import (
    best_neighbors,
    correlate_stations,
    likely_neighbors,
)
from gaugecast.operators.history import CLOSE_MIN_R, CLOSE_NEIGHBORS, RAIN_LAGS
from gaugecast.operators.neighbors import (
    NeighborGraph,
    with_neighbor_axis_lags,
    with_neighbor_day_lags,
    with_neighbor_row_lags,
)
from gaugecast.operators.panel import compute_daily_mean
from gaugecast.plans.inputs import read_rain_panel
from gaugecast.schema import RAIN
from gaugecast.sources.storage import frees_scratch, materialize
from gaugecast.sources.tables import read_table


def station_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise station correlations of daily rainfall, averaging reports per station-day."""
    return correlate_stations(
        compute_daily_mean(read_table(spark, input_dir, "observations"), RAIN)
    )


@frees_scratch
def correlation_neighbors(
    spark: SparkSession, input_dir: str, count: int = 5, min_r: float = 0.3
) -> DataFrame:
    """Build the neighbour graph by linking each station to its most correlated stations."""
    return best_neighbors(read_rain_panel(spark, input_dir), count, min_r)


@frees_scratch
def approx_neighbors(
    spark: SparkSession, input_dir: str, count: int = 5, min_r: float = 0.3
) -> DataFrame:
    """Approximate each station's most correlated neighbours without an all-pairs comparison."""
    return likely_neighbors(read_rain_panel(spark, input_dir), count, min_r)


@frees_scratch
def network_neighbors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each station's most correlated neighbours within its regional network."""
    networks_df = (
        read_table(spark, input_dir, "stations").select("location", "network").dropna()
    )
    groups_df = networks_df.select("location", F.col("network").alias("group"))
    edges_df = best_neighbors(
        read_rain_panel(spark, input_dir), CLOSE_NEIGHBORS, CLOSE_MIN_R, groups_df
    )
    return edges_df.join(networks_df, "location").select("network", *edges_df.columns)


def _read_rain_and_stations(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    rain_df = materialize(
        read_rain_panel(spark, input_dir).withColumnRenamed(RAIN, "rain")
    )
    return rain_df, read_table(spark, input_dir, "stations")


def neighbor_day_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the listed neighbours' mean and maximum rainfall per station-day, at lags of 0 and 1 days."""
    panel_df, stations_df = _read_rain_and_stations(spark, input_dir)
    return with_neighbor_day_lags(
        panel_df, NeighborGraph.listed_in(stations_df), (0, 1), value="rain"
    ).drop("rain")


def neighbor_row_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lag the listed neighbours' mean rainfall by row offset within each station."""
    panel_df, stations_df = _read_rain_and_stations(spark, input_dir)
    graph = NeighborGraph.listed_in(stations_df)
    return with_neighbor_row_lags(
        panel_df, graph, (1, 2, 3), registered=stations_df, value="rain"
    ).drop("rain")


def neighbor_axis_lag(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lag the listed neighbours' mean rainfall along the panel-wide date axis, by up to 91 steps."""
    panel_df, stations_df = _read_rain_and_stations(spark, input_dir)
    return with_neighbor_axis_lags(
        panel_df, NeighborGraph.listed_in(stations_df), RAIN_LAGS, value="rain"
    ).drop("rain")
