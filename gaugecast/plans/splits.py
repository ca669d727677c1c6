"""Jobs that build train/validation splits, cross-validation folds and sample weights."""

from pyspark.sql import DataFrame, SparkSession

from gaugecast.models.tuning import score_climatology
from gaugecast.operators import splits, weights
from gaugecast.operators.distributions import compute_summary_stats, value_counts
from gaugecast.operators.panel import repartition_by_station, materialize_by_station
from gaugecast.plans.inputs import read_labelled_rows, read_panel, read_holdout_split
from gaugecast.schema import STATION_DAY_KEY, LABEL, MEASURE_COLUMNS
from gaugecast.session import allow_bucketed_joins
from gaugecast.sources.storage import (
    frees_scratch,
    materialize,
    resolve_output_dir,
    write_tables,
)


def training_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    after_year: int = splits.LAST_EXCLUDED_YEAR,
    missing_rain: str = "zero",
    months: int = splits.VALIDATION_MONTHS,
) -> DataFrame:
    """Split each station into labelled training rows and a masked validation period (24 months by default).

    `missing_rain` is "zero", "drop" or "keep". Writes `train`, `validation` (without labels) and
    `validation_labels`.
    """
    labelled_df = splits.build_labelled_rows(
        read_panel(spark, input_dir), after_year, missing_rain
    )
    masked_df = splits.mask_validation_rain(splits.with_holdout(labelled_df, months))
    split_df = materialize(
        masked_df.select(*STATION_DAY_KEY, "role", *MEASURE_COLUMNS, LABEL, "is_wet")
    )
    write_tables(
        resolve_output_dir(spark, output_dir),
        train=splits.filter_train_rows(split_df).drop("role"),
        validation=splits.filter_validation_rows(split_df).select(
            *STATION_DAY_KEY, *MEASURE_COLUMNS
        ),
        validation_labels=splits.filter_validation_rows(split_df).select(
            *STATION_DAY_KEY, LABEL, "is_wet"
        ),
    )
    return split_df


def station_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact upper quantiles of each station's daily rainfall."""
    return weights.compute_tail_quantiles(
        repartition_by_station(read_labelled_rows(spark, input_dir))
    )


def tail_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weight labelled rows by their position in the upper tail of the station's rainfall distribution."""
    weighted_df = weights.with_tail_weights(
        repartition_by_station(read_labelled_rows(spark, input_dir))
    )
    return weighted_df.select(
        *STATION_DAY_KEY, LABEL, "global_weight", "station_weight"
    )


def tail_weight_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics for both tail weights, to check how much heavy-rain days are upweighted."""
    weight_cols = ["global_weight", "station_weight"]
    weights_df = tail_weights(spark, input_dir).selectExpr(
        *[f"double({name}) AS {name}" for name in weight_cols]
    )
    summary_df = compute_summary_stats(
        value_counts(weights_df, weight_cols),
        {"q50": 0.5, "q90": 0.9, "q95": 0.95, "q99": 0.99},
    )
    return summary_df.drop("n_values", "null_pct")


def class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the class weight that balances wet and dry training days, per station and overall."""
    return weights.compute_wet_class_weights(
        splits.filter_train_rows(read_holdout_split(spark, input_dir))
    )


def wet_holdout_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each station's wet days into tuning rows and a final-year holdout."""
    wet_df = splits.with_wet_holdout(
        repartition_by_station(read_labelled_rows(spark, input_dir))
    ).where("is_wet = 1")
    return wet_df.select(
        *STATION_DAY_KEY,
        LABEL,
        "cutoff",
        "role",
        "n_train_wet",
        "n_validation_wet",
        "tunable",
    )


def _build_year_folds(
    materialized_df: DataFrame, folds: int, years_per_fold: int
) -> DataFrame:
    return splits.explode_year_folds(
        materialized_df,
        splits.get_fold_start_years(materialized_df, folds, years_per_fold),
        years_per_fold,
    )


def year_folds(
    spark: SparkSession, input_dir: str, folds: int = 3, years_per_fold: int = 1
) -> DataFrame:
    """Assign rows to walk-forward folds that each validate on whole calendar years."""
    folds_df = _build_year_folds(
        materialize(read_labelled_rows(spark, input_dir).select(STATION_DAY_KEY)),
        folds,
        years_per_fold,
    )
    return folds_df.select("fold", *STATION_DAY_KEY, "validation_year", "role")


def expanding_folds(spark: SparkSession, input_dir: str, folds: int = 5) -> DataFrame:
    """Assign each station's rows to time-ordered folds with an expanding training window."""
    folds_df = splits.explode_expanding_folds(
        repartition_by_station(read_labelled_rows(spark, input_dir)), folds
    )
    return folds_df.select("fold", *STATION_DAY_KEY, "row_index", "role")


def shuffled_folds(
    spark: SparkSession, input_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Randomly assign each station's rows to folds of near-equal size, reproducibly for a given `seed`."""
    return splits.with_shuffled_fold(
        repartition_by_station(
            read_labelled_rows(spark, input_dir).select(STATION_DAY_KEY)
        ),
        folds,
        seed,
    )


@frees_scratch
def climatology_fold_scores(
    spark: SparkSession, input_dir: str, folds: int = 3, years_per_fold: int = 1
) -> DataFrame:
    """Cross-validate the smoothed station-month mean as a baseline, refitting it in every year fold."""
    labelled_df = materialize_by_station(
        read_labelled_rows(spark, input_dir).select(*STATION_DAY_KEY, LABEL)
    )
    with allow_bucketed_joins(spark):
        return materialize(
            score_climatology(_build_year_folds(labelled_df, folds, years_per_fold))
        )
