"""Jobs that profile the input tables and compute climate statistics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.operators import climate, distributions, profiling
from gaugecast.operators.panel import union_by_name, union_with_source
from gaugecast.operators.splits import filter_train_rows
from gaugecast.operators.weights import TAIL_QUANTILES
from gaugecast.plans.inputs import read_rain_panel, read_holdout_split
from gaugecast.schema import LABEL, MEASURE_COLUMNS, RAIN, get_double_columns
from gaugecast.session import run_concurrently, create_small_dataframe
from gaugecast.sources.storage import (
    frees_scratch,
    materialize,
    resolve_output_dir,
    write_table,
)
from gaugecast.sources.tables import get_source_dtypes, read_table

REPORT_TABLES = ("observations", "future_observations")
PREVIEW_ROWS = 5


@frees_scratch
def profile_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full exploratory analysis: profile every raw measure and write the report tables.

    Returns `profile`. Also writes the overview and column types, a preview of both inputs,
    yearly availability, the rainfall distribution, and the monthly means and totals.
    """
    output_path = resolve_output_dir(spark, output_dir)
    tables = _read_report_tables(spark, input_dir)
    counts_df, panel = run_concurrently(
        spark,
        lambda: materialize(_count_measure_values(tables)),
        lambda: materialize(read_rain_panel(spark, input_dir)),
    )
    rain_counts_df = counts_df.where(
        (F.col("source") == "observations") & (F.col("column_name") == RAIN)
    )
    report_builders = {
        "profile": lambda: distributions.compute_summary_stats(
            counts_df, by=["source"]
        ),
        "rain_box_summary": lambda: distributions.compute_boxplot_stats(rain_counts_df),
        "rain_density_curve": lambda: distributions.compute_kde(rain_counts_df),
        "rain_histogram": lambda: distributions.compute_histogram(rain_counts_df),
        "top_station_monthly_totals": lambda: profiling.compute_top_station_monthly_totals(
            panel
        ),
        "monthly_climatology": lambda: profiling.compute_mean_rain_by_month(panel),
        "panel_overview": lambda: panel_overview(spark, input_dir, output_path),
        "yearly_availability": lambda: profiling.compute_availability_by_year(
            tables["observations"], MEASURE_COLUMNS
        ),
        **{
            f"first_rows_of_{name}": partial(_get_preview_rows, df)
            for name, df in tables.items()
        },
    }

    def write_report(name: str) -> DataFrame:
        return write_table(report_builders[name](), f"{output_path}/{name}")

    return run_concurrently(
        spark, *[partial(write_report, name) for name in report_builders]
    )[0]


def _read_report_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, input_dir, name) for name in REPORT_TABLES}


def _count_measure_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Compute value counts by source, adding a zero-count row per column so that empty tables are also profiled."""
    counts_df = union_with_source(
        **{
            name: distributions.value_counts(df, get_double_columns(df))
            for name, df in tables.items()
        }
    )
    placeholder_rows = [
        (name, column, None, 0)
        for name, df in tables.items()
        for column in get_double_columns(df)
    ]
    return union_by_name(
        counts_df,
        create_small_dataframe(
            counts_df.sparkSession, placeholder_rows, counts_df.schema
        ),
    )


def _get_preview_rows(reports: DataFrame) -> DataFrame:
    return reports.orderBy("date", "location", "report_id").limit(PREVIEW_ROWS)


def panel_overview(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the size, station count and date range of the historical and future inputs.

    Writes `column_types`, the column names and data types in their source schemas.
    """
    dtypes_by_table = {
        name: get_source_dtypes(spark, input_dir, name) for name in REPORT_TABLES
    }
    dtype_rows = [
        (name, *field) for name in dtypes_by_table for field in dtypes_by_table[name]
    ]
    write_table(
        create_small_dataframe(
            spark, dtype_rows, "source string, column_name string, data_type string"
        ).coalesce(1),
        f"{resolve_output_dir(spark, output_dir)}/column_types",
    )
    overviews = {
        name: profiling.compute_overview(df).withColumn(
            "n_columns", F.lit(len(dtypes_by_table[name]))
        )
        for name, df in _read_report_tables(spark, input_dir).items()
    }
    return union_with_source(**overviews).select(
        "source",
        "n_rows",
        "n_columns",
        "n_stations",
        "n_station_days",
        "first_date",
        "last_date",
    )


def yearly_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the non-null values of each measure per year."""
    return profiling.compute_availability_by_year(
        read_table(spark, input_dir, "observations"), MEASURE_COLUMNS
    )


def _read_rain_value_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(
        distributions.value_counts(read_table(spark, input_dir, "observations"), [RAIN])
    )


@frees_scratch
def rain_histogram(spark: SparkSession, input_dir: str, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of reported daily rainfall."""
    return distributions.compute_histogram(
        _read_rain_value_counts(spark, input_dir), bins
    )


@frees_scratch
def rain_box_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier counts of reported daily rainfall."""
    return distributions.compute_boxplot_stats(
        _read_rain_value_counts(spark, input_dir)
    )


@frees_scratch
def rain_density_curve(
    spark: SparkSession, input_dir: str, points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of reported daily rainfall on a grid."""
    return distributions.compute_kde(_read_rain_value_counts(spark, input_dir), points)


@frees_scratch
def wet_log_histogram(spark: SparkSession, input_dir: str, bins: int = 50) -> DataFrame:
    """Compute a histogram of log rainfall on wet training days, since amounts are modelled on the log scale."""
    log_rain_df = (
        filter_train_rows(read_holdout_split(spark, input_dir))
        .where("is_wet = 1")
        .select(F.log(LABEL).alias("log_rain"))
    )
    return distributions.compute_histogram(
        materialize(distributions.value_counts(log_rain_df, ["log_rain"])), bins
    )


def monthly_climatology(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean daily rainfall per calendar month across all stations and years."""
    return profiling.compute_mean_rain_by_month(read_rain_panel(spark, input_dir))


def top_station_monthly_totals(
    spark: SparkSession, input_dir: str, count: int = 5
) -> DataFrame:
    """Compute monthly rainfall totals for the top `count` stations by row count."""
    return profiling.compute_top_station_monthly_totals(
        read_rain_panel(spark, input_dir), count
    )


def wet_pattern_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate each station's day-of-year wet pattern across years."""
    return climate.correlate_wet_days(read_rain_panel(spark, input_dir))


def yearly_extremes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the count and magnitude of extreme rainfall days per station and year."""
    return climate.extremes_by_year(read_rain_panel(spark, input_dir))


def extreme_persistence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the year-to-year autocorrelation of extreme rainfall for each station."""
    return climate.extreme_autocorrelation(yearly_extremes(spark, input_dir))


def approx_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile all measures in one pass, with approximate quartiles and distinct counts."""
    return profiling.compute_approx_column_stats(
        read_table(spark, input_dir, "observations"), MEASURE_COLUMNS
    )


def approx_monthly_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate upper-tail rainfall quantiles per calendar month across all stations and years."""
    return profiling.compute_approx_rain_quantiles_by_month(
        read_rain_panel(spark, input_dir), TAIL_QUANTILES
    )
