"""Evaluation metrics for predicted rainfall and wet-day probabilities against the label `y_true`.

`models` maps each model's short name, as used in reports, to its prediction column.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.numeric import safe_divide, root_mean_square
from gaugecast.functions.weather import rain_intensity_features
from gaugecast.operators.ordering import (
    get_top_n,
    with_global_row_number,
    with_running_totals,
)
from gaugecast.schema import LABEL, WET_THRESHOLD_MM

# A day is classified as wet when its probability exceeds this threshold.
WET_PROBABILITY_THRESHOLD = 0.5


def _signed_error(prediction_col: str) -> Column:
    return F.col(prediction_col) - F.col(LABEL)


def _mae_aggregations(models: Mapping[str, str]) -> list[Column]:
    mae_cols = [
        F.avg(F.abs(_signed_error(column))).alias(f"mae_{name}")
        for name, column in models.items()
    ]
    return [F.count("*").alias("n_rows"), *mae_cols]


def with_error_columns(df: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Add each model's signed, absolute and squared error. A positive signed error is an overprediction."""
    error_cols = {}
    for name, column in models.items():
        error = _signed_error(column)
        error_cols |= {
            f"err_{name}": error,
            f"abs_err_{name}": F.abs(error),
            f"sq_err_{name}": error * error,
        }
    return df.withColumns(error_cols)


def compute_rmse(
    df: DataFrame, models: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count and each model's root mean squared error, overall or grouped by `by`."""
    rmse_cols = [
        root_mean_square(_signed_error(column)).alias(f"rmse_{name}")
        for name, column in models.items()
    ]
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"), *rmse_cols)


def best_model_by_rmse(model_names: Iterable[str]) -> Column:
    """Return the name of the model with the lowest RMSE in a `compute_rmse` row. Ties go to the first; nulls rank last."""
    rmse_cols = {name: F.col(f"rmse_{name}") for name in model_names}
    min_rmse = F.array_min(F.array(*rmse_cols.values()))
    return F.coalesce(
        *[F.when(rmse.eqNullSafe(min_rmse), name) for name, rmse in rmse_cols.items()]
    )


def compute_mae_by_station(df: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Compute each model's mean absolute error per station. `worst_rank` is 1 where the first model's MAE is highest."""
    station_mae_df = df.groupBy("location").agg(*_mae_aggregations(models))
    first_model_mae = F.round(f"mae_{next(iter(models))}", 9)
    return with_global_row_number(
        station_mae_df, [first_model_mae.desc(), "location"], "worst_rank"
    )


def compute_mae_by_intensity(df: DataFrame, models: Mapping[str, str]) -> DataFrame:
    """Compute each model's mean absolute error per observed rain intensity bin."""
    binned_df = df.withColumns(rain_intensity_features(F.col(LABEL))).where(
        "bin_order IS NOT NULL"
    )
    return binned_df.groupBy("rain_bin", "bin_order").agg(*_mae_aggregations(models))


def get_largest_errors(
    df: DataFrame, prediction_col: str, n: int, *tie_breakers: str
) -> DataFrame:
    """Return the `n` rows with the largest squared error, adding `sq_err` and `error_rank`."""
    errors_df = df.withColumn(
        "sq_err", _signed_error(prediction_col) * _signed_error(prediction_col)
    ).where("sq_err IS NOT NULL")
    return get_top_n(errors_df, [F.desc("sq_err"), *tie_breakers], n, "error_rank")


def _select_scores_and_labels(df: DataFrame, probability_col: str) -> DataFrame:
    valid_df = df.dropna(subset=[probability_col, LABEL])
    return valid_df.select(
        F.col(probability_col).alias("score"),
        (F.col(LABEL) > WET_THRESHOLD_MM).alias("wet"),
    )


def classification_report(df: DataFrame, probability_col: str = "p_wet") -> DataFrame:
    """Compute precision, recall and F1 for the dry and wet classes, their macro and weighted averages, and accuracy.

    Division by zero yields 0.
    """
    actual_wet = F.col("wet")
    predicted_wet = F.col("score") > WET_PROBABILITY_THRESHOLD

    def compute_class_metrics(actual: Column, predicted: Column) -> Column:
        true_positives = F.count_if(actual & predicted)
        n_predicted = F.count_if(predicted)
        support = F.count_if(actual)
        return F.struct(
            safe_divide(true_positives, n_predicted, 0).alias("class_precision"),
            safe_divide(true_positives, support, 0).alias("class_recall"),
            safe_divide(2 * true_positives, n_predicted + support, 0).alias("f1"),
            support.alias("support"),
        )

    class_metrics_df = _select_scores_and_labels(df, probability_col).agg(
        compute_class_metrics(~actual_wet, ~predicted_wet).alias("dry"),
        compute_class_metrics(actual_wet, predicted_wet).alias("wet"),
        safe_divide(F.count_if(actual_wet == predicted_wet), F.count("*"), 0).alias(
            "accuracy"
        ),
    )

    def average_metrics(dry_weight: Column, wet_weight: Column) -> Column:
        means = [
            safe_divide(
                dry_weight * F.col(f"dry.{name}") + wet_weight * F.col(f"wet.{name}"),
                dry_weight + wet_weight,
                0,
            ).alias(name)
            for name in ("class_precision", "class_recall", "f1")
        ]
        return F.struct(
            *means, (F.col("dry.support") + F.col("wet.support")).alias("support")
        )

    averages = {
        "macro": average_metrics(F.lit(1), F.lit(1)),
        "weighted": average_metrics(F.col("dry.support"), F.col("wet.support")),
    }
    report_df = class_metrics_df.withColumns(averages).unpivot(
        "accuracy", ["dry", "wet", *averages], "label", "scores"
    )
    return report_df.select("label", "scores.*", "accuracy")


def compute_ranking_metrics(df: DataFrame, probability_col: str = "p_wet") -> DataFrame:
    """Return a single row with the exact ROC AUC (ties count as half) and average precision."""
    score_counts_df = (
        _select_scores_and_labels(df, probability_col)
        .groupBy("score")
        .agg(F.count_if("wet").alias("wet"), F.count_if(~F.col("wet")).alias("dry"))
    )
    cumulative_df = with_running_totals(
        score_counts_df, [F.desc("score")], ["wet", "dry"]
    )
    wet_at_score = F.col("wet").cast("double")
    n_wet = F.sum("wet")
    n_dry = F.sum("dry")
    dry_ranked_below = F.col("dry_total") - F.col("dry_so_far") + F.col("dry") / 2
    precision = F.col("wet_so_far") / (F.col("wet_so_far") + F.col("dry_so_far"))
    return cumulative_df.agg(
        F.coalesce(n_wet, F.lit(0)).alias("n_wet"),
        F.coalesce(n_dry, F.lit(0)).alias("n_dry"),
        F.try_divide(
            F.sum(wet_at_score * dry_ranked_below), n_wet.cast("double") * n_dry
        ).alias("roc_auc"),
        F.try_divide(F.sum(wet_at_score * precision), n_wet).alias("average_precision"),
    )
