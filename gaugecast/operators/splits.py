"""Labelling, train/validation splits and cross-validation folds."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.functions.weather import is_wet
from gaugecast.operators.cleaning import drop_rows_without_measures, fill_peaks
from gaugecast.operators.windows import station_date_window
from gaugecast.schema import (
    LABEL,
    RAIN,
    WEATHER_PANEL_SPEC,
    WET_THRESHOLD_MM,
    PanelSpec,
    quoted,
)

TRAIN, VALIDATION = "train", "validation"

# Models train on the years after this one; earlier records often contain only rainfall.
LAST_EXCLUDED_YEAR = 2015
VALIDATION_MONTHS = 24
# Minimum number of wet days in a station's holdout set needed to compare hyperparameters.
MIN_HOLDOUT_WET_DAYS = 20


def _split_role(is_validation: Column) -> Column:
    return F.when(is_validation, VALIDATION).otherwise(TRAIN)


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `role` is "train"."""
    return df.where(F.col("role") == TRAIN)


def filter_validation_rows(df: DataFrame) -> DataFrame:
    """Return the rows whose `role` is "validation"."""
    return df.where(F.col("role") == VALIDATION)


def filter_after_year(
    panel: DataFrame, year: int, missing_rain: str = "drop"
) -> DataFrame:
    """Return the rows after `year`. `missing_rain` sets how null rainfall is handled: "drop", "zero" or "keep"."""
    recent_df = panel.where(F.col("date") >= datetime.date(year + 1, 1, 1))
    if missing_rain == "drop":
        return recent_df.where(F.isnotnull(RAIN))
    if missing_rain == "zero":
        return recent_df.withColumn(RAIN, F.coalesce(RAIN, F.lit(0.0)))
    if missing_rain == "keep":
        return recent_df
    raise ValueError(f"missing_rain must be drop, zero or keep, not {missing_rain!r}.")


def build_labelled_rows(
    panel: DataFrame,
    after_year: int = LAST_EXCLUDED_YEAR,
    missing_rain: str = "zero",
    wet_threshold: float = WET_THRESHOLD_MM,
) -> DataFrame:
    """Build the modelling dataset, with the label columns `y_true` and `is_wet`."""
    df = fill_peaks(
        filter_after_year(drop_rows_without_measures(panel), after_year, missing_rain)
    )
    return df.withColumns(
        {LABEL: F.col(RAIN), "is_wet": is_wet(F.col(RAIN), wet_threshold)}
    )


def with_holdout(
    df: DataFrame,
    months: int = VALIDATION_MONTHS,
    include_cutoff: bool = False,
    spec: PanelSpec = WEATHER_PANEL_SPEC,
) -> DataFrame:
    """Add each entity's `cutoff`, `months` before its last date, and a `role` marking later rows as validation."""
    entity_col, date_col = map(quoted, spec.key)
    cutoff = F.add_months(F.max(date_col).over(Window.partitionBy(entity_col)), -months)
    days_since_cutoff = F.datediff(date_col, "cutoff")
    is_validation = days_since_cutoff >= 0 if include_cutoff else days_since_cutoff > 0
    return df.withColumn("cutoff", cutoff).withColumn(
        "role", _split_role(is_validation)
    )


def with_date_holdout(df: DataFrame, fraction: float) -> DataFrame:
    """Add a `role` marking the latest `fraction` of distinct dates as validation, with one cutoff for all stations."""
    dates = sorted(row.date for row in df.select("date").distinct().collect())
    holdout_dates = dates[len(dates) - int(fraction * len(dates)) :]
    return df.withColumn(
        "role",
        _split_role(
            F.col("date") >= holdout_dates[0] if holdout_dates else F.lit(False)
        ),
    )


def mask_validation_rain(df: DataFrame) -> DataFrame:
    """Set rainfall to null in validation rows, as it would be at forecast time."""
    return df.withColumn(RAIN, F.when(F.col("role") == TRAIN, F.col(RAIN)))


def mask_labels(df: DataFrame) -> DataFrame:
    """Drop the rainfall and label columns to prevent target leakage during evaluation."""
    return df.drop(RAIN, LABEL, "is_wet")


def with_wet_holdout(df: DataFrame) -> DataFrame:
    """Hold out each station's last year, and add its wet-day count per split and a `tunable` flag."""
    station_window = Window.partitionBy("location")
    wet_day_counts = {
        f"n_{role}_wet": F.count_if(
            (F.col("role") == role) & (F.col("is_wet") == 1)
        ).over(station_window)
        for role in (TRAIN, VALIDATION)
    }
    is_tunable = (F.col("n_validation_wet") >= MIN_HOLDOUT_WET_DAYS) & (
        F.col("n_train_wet") > 0
    )
    return (
        with_holdout(df, 12, include_cutoff=True)
        .withColumns(wet_day_counts)
        .withColumn("tunable", is_tunable)
    )


def get_fold_start_years(
    df: DataFrame, num_folds: int = 3, years_per_fold: int = 1
) -> dict[int, int]:
    """Return the first validation year of each walk-forward fold, counting back through the years with data.

    Folds that would start before the earliest year are omitted.
    """
    years = sorted(row[0] for row in df.select(F.year("date")).distinct().collect())
    start_indices = {
        fold: len(years) - (num_folds - fold) * years_per_fold
        for fold in range(num_folds)
    }
    return {fold: years[index] for fold, index in start_indices.items() if index >= 0}


def explode_year_folds(
    df: DataFrame, start_years: dict[int, int], years_per_fold: int = 1
) -> DataFrame:
    """Explode each row into the folds from `get_fold_start_years` that use it.

    Years before a fold's validation period are used for training; years after it are excluded.
    """
    fold_map = F.map_from_arrays(
        F.lit(list(start_years)), F.lit(list(start_years.values()))
    ).cast("map<int,int>")
    year_offset = F.year("date") - F.col("validation_year")
    return (
        df.select("*", F.explode(fold_map).alias("fold", "validation_year"))
        .where(year_offset < years_per_fold)
        .withColumn("role", _split_role(year_offset >= 0))
    )


def explode_expanding_folds(df: DataFrame, num_folds: int = 5) -> DataFrame:
    """Explode each row into the per-station expanding-window folds that use it.

    The end of each station's series is split into `num_folds` equal blocks. Each fold validates on one
    block and trains on all preceding rows. Stations with too few rows to fill the blocks are dropped.
    """
    full_window = station_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = df.withColumns(
        {
            "row_index": F.row_number().over(station_date_window()) - 1,
            "_size": F.count("*").over(full_window),
        }
    )
    block_size = F.floor(F.col("_size") / (num_folds + 1))
    validation_start = F.col("_size") - (num_folds - F.col("fold")) * block_size
    return (
        indexed_df.where(block_size > 0)
        .withColumn("fold", F.explode(F.lit(list(range(num_folds)))))
        .where(F.col("row_index") < validation_start + block_size)
        .withColumn("role", _split_role(F.col("row_index") >= validation_start))
        .drop("_size")
    )


def with_shuffled_fold(df: DataFrame, num_folds: int = 5, seed: int = 42) -> DataFrame:
    """Add each row's validation `fold` and its station's row count, `n_rows`.

    Rows are assigned in the order of a seeded hash of their key, so a station's folds are nearly equal
    in size and independent of input partitioning, row order and other stations.
    """
    hash_window = Window.partitionBy("location").orderBy("_draw", "date")
    full_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumn("_draw", F.xxhash64(F.lit(seed), "location", "date"))
        .withColumns(
            {
                "n_rows": F.count("*").over(full_window),
                "fold": F.ntile(num_folds).over(hash_window) - 1,
            }
        )
        .drop("_draw")
    )


def explode_shuffled_folds(
    df: DataFrame, num_folds: int = 5, seed: int = 42
) -> DataFrame:
    """Emit each row once per shuffled fold, with its `role`. Stations with fewer rows than folds are dropped."""
    assigned_df = with_shuffled_fold(df, num_folds, seed).withColumnRenamed(
        "fold", "_own_fold"
    )
    return (
        assigned_df.where(F.col("n_rows") >= num_folds)
        .withColumn("fold", F.explode(F.lit(list(range(num_folds)))))
        .withColumn("role", _split_role(F.col("fold") == F.col("_own_fold")))
        .drop("_own_fold", "n_rows")
    )
