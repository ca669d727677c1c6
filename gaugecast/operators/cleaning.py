"""Fill date gaps in a panel and impute missing temperature, wind and peak rain values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugecast.operators.gaps import insert_missing_days
from gaugecast.operators.windows import station_date_window
from gaugecast.schema import (
    MEASURE_COLUMNS,
    PEAK_RAIN_COLUMNS,
    TEMP_AND_WIND_COLUMNS,
    get_existing_columns,
)
from gaugecast.sources.storage import materialize, materialize_parquet

MAX_INTERPOLATION_DAYS = 3


def has_any_measure(
    rows: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> Column:
    """Return a condition that is true where at least one of `measures` is non-null."""
    return F.coalesce(*get_existing_columns(rows, measures), F.lit(None)).isNotNull()


def drop_rows_without_measures(
    rows: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Drop rows where all `measures` are null."""
    return rows.where(has_any_measure(rows, measures))


def fill_peaks(rows: DataFrame) -> DataFrame:
    """Fill null rain peaks with 0, since gauges report no peak when it did not rain."""
    return rows.withColumns(
        {
            name: F.coalesce(name, F.lit(0.0))
            for name in get_existing_columns(rows, PEAK_RAIN_COLUMNS)
        }
    )


def _last_non_null(column: str, window: WindowSpec) -> tuple[Column, Column]:
    """Return the last non-null value of `column` up to the current row of `window`, and its date."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    observed_date = F.when(F.isnotnull(column), F.col("date"))
    return F.last(column, ignorenulls=True).over(running_window), F.last(
        observed_date, ignorenulls=True
    ).over(running_window)


def interpolate(
    panel: DataFrame, columns: Sequence[str], limit: int = MAX_INTERPOLATION_DAYS
) -> DataFrame:
    """Fill the first `limit` days of each null run by linear interpolation across the whole run.

    Trailing nulls are forward-filled up to the same limit; leading nulls stay null.
    """
    forward_window = station_date_window()
    backward_window = Window.partitionBy("location").orderBy(F.desc("date"))
    neighbor_cols, filled_cols = {}, {}
    for name in columns:
        temp_names = [
            f"_{name}_{suffix}"
            for suffix in ("before", "before_date", "after", "after_date")
        ]
        neighbor_cols |= zip(
            temp_names,
            (
                *_last_non_null(name, forward_window),
                *_last_non_null(name, backward_window),
            ),
        )
        prev_value, prev_date, next_value, next_date = map(F.col, temp_names)
        elapsed_days = F.datediff("date", prev_date)
        slope = F.try_divide(next_value - prev_value, F.datediff(next_date, prev_date))
        filled_cols[name] = F.coalesce(
            name,
            F.when(
                elapsed_days <= limit,
                F.coalesce(prev_value + slope * elapsed_days, prev_value),
            ),
        )
    return (
        panel.withColumns(neighbor_cols).withColumns(filled_cols).drop(*neighbor_cols)
    )


def fill_month_means(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the mean of the same station and calendar month over all years."""
    station_month_window = Window.partitionBy("location", "_month")
    filled_cols = {
        name: F.coalesce(name, F.avg(name).over(station_month_window))
        for name in columns
    }
    return (
        panel.withColumn("_month", F.month("date"))
        .withColumns(filled_cols)
        .drop("_month")
    )


def fill_overall_means(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the global mean. The panel is materialized because it is read twice."""
    if not columns:
        return panel
    panel = materialize_parquet(panel)
    means = panel.agg(*[F.avg(name).alias(name) for name in columns]).first().asDict()
    return panel.withColumns(
        {name: F.coalesce(name, F.lit(mean)) for name, mean in means.items()}
    )


def clean(panel: DataFrame) -> DataFrame:
    """Return one row per day in each station's date range, with all measures except rain imputed.

    Temperature and wind are imputed by interpolation, then the station's monthly mean, then the
    global mean; each stage includes previously imputed values. Absent measure columns are skipped.
    """
    columns = get_existing_columns(panel, TEMP_AND_WIND_COLUMNS)
    return (
        insert_missing_days(drop_rows_without_measures(panel))
        .select("date", "location", *get_existing_columns(panel, MEASURE_COLUMNS))
        .transform(fill_peaks)
        .transform(interpolate, columns)
        .transform(fill_month_means, columns)
        .transform(fill_overall_means, columns)
    )


def build_imputation_report(panel: DataFrame) -> DataFrame:
    """Count the days imputed by each stage of `clean`, per station and temperature or wind column."""
    columns = get_existing_columns(panel, TEMP_AND_WIND_COLUMNS)
    daily_df = insert_missing_days(drop_rows_without_measures(panel))
    day_number = F.row_number().over(station_date_window())
    null_run_cols = {
        f"_{name}_run": F.coalesce(
            F.datediff("date", _last_non_null(name, station_date_window())[1]),
            day_number,
        )
        for name in columns
    }
    imputed_df = (
        interpolate(daily_df.withColumns(null_run_cols), columns)
        .withColumns({f"_{name}_interpolated": F.col(name) for name in columns})
        .transform(fill_month_means, columns)
    )

    def count_by_stage(name: str) -> Column:
        n_observed = F.count_if(F.col(f"_{name}_run") == 0)
        n_after_interpolation = F.count(f"_{name}_interpolated")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_days"),
            n_observed.alias("n_observed"),
            (n_after_interpolation - n_observed).alias("n_interpolated"),
            (F.count(name) - n_after_interpolation).alias("n_month_mean"),
            (F.count("*") - F.count(name)).alias("n_left"),
            F.max(f"_{name}_run").alias("longest_null_run"),
        )

    counts_df = imputed_df.groupBy("location").agg(
        F.array(*map(count_by_stage, columns)).alias("counts")
    )
    report_df = materialize(counts_df.select("location", F.inline("counts")))
    observed_columns = (
        report_df.where("n_observed > 0").select("column_name").distinct().collect()
    )
    has_mean = F.col("column_name").isin([row.column_name for row in observed_columns])
    return report_df.select(
        *report_df.drop("n_left", "longest_null_run").columns,
        F.when(has_mean, F.col("n_left")).otherwise(0).alias("n_global_mean"),
        F.when(has_mean, 0).otherwise(F.col("n_left")).alias("n_missing"),
        "longest_null_run",
    )
