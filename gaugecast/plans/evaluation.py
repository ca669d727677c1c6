"""Jobs that export, ensemble, calibrate and evaluate logged forecasts."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.models.isotonic import IsotonicCalibrator
from gaugecast.models.stacking import (
    BASE_PREDICTIONS,
    BlendSearch,
    LinearStacker,
    TreeCalibrator,
    TreeStacker,
)
from gaugecast.operators import delivery, metrics
from gaugecast.operators.panel import (
    StationFilter,
    deduplicate_station_days,
    filter_by_stations,
)
from gaugecast.operators.splits import filter_train_rows, with_date_holdout
from gaugecast.plans.inputs import read_rain_panel
from gaugecast.schema import STATION_DAY_KEY, LABEL
from gaugecast.session import run_concurrently
from gaugecast.sources.storage import (
    frees_scratch,
    materialize,
    resolve_output_dir,
    write_table,
    write_tables,
)
from gaugecast.sources.tables import read_table

LOGGED_MODELS = {"a": "pred_a", "b": "pred_b", "ens": "pred_ens"}


def _read_forecast_log(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "forecast_log")


def _read_comparable_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the logged forecasts that have a label and a prediction from every model."""
    return _read_forecast_log(spark, input_dir).dropna(
        subset=[*LOGGED_MODELS.values(), LABEL]
    )


def _fit_meta_models(
    rows: DataFrame, max_trees: int | None
) -> tuple[PipelineModel, dict[str, str]]:
    """Fit all stackers and calibrators.

    Returns a single PipelineModel and a mapping from model name to prediction column, including the logged models.
    """
    estimators = (
        LinearStacker(output="stack_linear"),
        TreeStacker(output="stack_trees", max_trees=max_trees),
        BlendSearch(output="blend_search"),
        IsotonicCalibrator(output="calibrate_isotonic"),
        TreeCalibrator(output="calibrate_trees", max_trees=max_trees),
    )
    models = run_concurrently(
        rows.sparkSession, *[partial(estimator.fit, rows) for estimator in estimators]
    )
    return PipelineModel(models), LOGGED_MODELS | {
        estimator.output: estimator.output for estimator in estimators
    }


@frees_scratch
def evaluation_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_trees: int | None = None,
) -> DataFrame:
    """Run the full evaluation: stack, blend and calibrate the logged forecasts, and compare all models.

    Metrics are in-sample, so they are optimistic for the more flexible models. Writes
    `predictions`, `rmse`, `mae_by_station`, `mae_by_intensity` and `worst_stacker_errors`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    forecasts_df = _read_comparable_forecasts(spark, input_dir)
    pipeline_model, prediction_cols = _fit_meta_models(forecasts_df, max_trees)
    scored_df = write_table(
        metrics.with_error_columns(
            pipeline_model.transform(forecasts_df), prediction_cols
        ),
        f"{output_path}/predictions",
    )
    return write_tables(
        output_path,
        rmse=metrics.compute_rmse(scored_df, prediction_cols),
        mae_by_station=metrics.compute_mae_by_station(scored_df, prediction_cols),
        mae_by_intensity=metrics.compute_mae_by_intensity(scored_df, prediction_cols),
        worst_stacker_errors=metrics.get_largest_errors(
            scored_df, "stack_trees", 5, "forecast_id"
        ),
    )["rmse"]


@frees_scratch
def evaluation_holdout(
    spark: SparkSession,
    input_dir: str,
    held_out_share: float = 0.25,
    max_trees: int | None = None,
) -> DataFrame:
    """Evaluate whether stacking or calibration reduces out-of-sample error.

    The latest dates in the log are held out. Returns one row per `role` with each model's RMSE; the
    difference between the two rows shows how much each model overfits.
    """
    split_df = with_date_holdout(
        _read_comparable_forecasts(spark, input_dir), held_out_share
    )
    pipeline_model, prediction_cols = _fit_meta_models(
        filter_train_rows(split_df), max_trees
    )
    return metrics.compute_rmse(
        pipeline_model.transform(split_df), prediction_cols, by=["role"]
    )


def forecast_log_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the latest logged forecast for each station-day as CSV to `forecast`."""
    latest_df = deduplicate_station_days(
        _read_forecast_log(spark, input_dir), "forecast_id"
    )
    export_df = materialize(
        delivery.with_delivery_columns(latest_df, "pred_ens").select(
            *STATION_DAY_KEY, *delivery.DELIVERY_COLUMNS
        )
    )
    delivery.export_forecast(
        export_df, f"{resolve_output_dir(spark, output_dir)}/forecast"
    )
    return export_df


def attach_truth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join the ground-truth gauge totals to logged forecasts on their delivery id."""
    forecasts_df = delivery.with_delivery_columns(
        _read_forecast_log(spark, input_dir), "pred_ens"
    )
    joined_df = delivery.with_truth(
        forecasts_df, read_table(spark, input_dir, "ground_truth")
    )
    return joined_df.select("forecast_id", "id", "prediksi", "n_truth", "gt")


def actual_vs_predicted(
    spark: SparkSession, input_dir: str, stations: StationFilter = None
) -> DataFrame:
    """Join each station's latest forecasts with its latest reported rainfall.

    `stations` optionally filters the result to one or more stations.
    """
    latest_df = deduplicate_station_days(
        filter_by_stations(_read_forecast_log(spark, input_dir), stations),
        "forecast_id",
    )
    return delivery.beside_actual(
        latest_df,
        filter_by_stations(read_rain_panel(spark, input_dir), stations),
        "pred_ens",
    )


def stack_linear(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stack the two base predictions with a least-squares regression on the label."""
    forecasts_df = _read_forecast_log(spark, input_dir)
    model = LinearStacker().fit(forecasts_df)
    coefficients = zip(
        ("intercept", "coef_a", "coef_b"), (model.intercept, *model.weights)
    )
    coefficient_cols = [
        F.lit(value).cast("double").alias(name) for name, value in coefficients
    ]
    return model.transform(forecasts_df).select(
        "forecast_id", *coefficient_cols, model.output
    )


@frees_scratch
def stack_trees(
    spark: SparkSession, input_dir: str, max_trees: int | None = None
) -> DataFrame:
    """Stack the two base predictions with boosted trees fitted to the label."""
    forecasts_df = _read_forecast_log(spark, input_dir)
    stacker = TreeStacker(max_trees=max_trees)
    return (
        stacker.fit(forecasts_df)
        .transform(forecasts_df)
        .select("forecast_id", *stacker.inputs, LABEL, stacker.output)
    )


def blend_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search 1,000 candidate weights for the best blend of the two base predictions."""
    forecasts_df = _read_forecast_log(spark, input_dir).dropna(
        subset=[*BASE_PREDICTIONS, LABEL]
    )
    model = BlendSearch().fit(forecasts_df)
    rmse_df = metrics.compute_rmse(
        model.transform(forecasts_df),
        {"blend": model.output, "a": "pred_a", "b": "pred_b"},
    )
    return rmse_df.select(
        "n_rows",
        F.lit(model.best_index).cast("int").alias("best_index"),
        *[
            F.lit(weight).cast("double").alias(f"weight_{name}")
            for name, weight in zip("ab", model.weights)
        ],
        F.col("rmse_blend").alias("rmse"),
        "rmse_a",
        "rmse_b",
    )


@frees_scratch
def calibrate_isotonic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correct the ensemble's bias with isotonic regression of the label on the prediction."""
    forecasts_df = _read_forecast_log(spark, input_dir)
    model = IsotonicCalibrator().fit(forecasts_df)
    return model.transform(forecasts_df).select(
        "forecast_id", model.prediction, model.output
    )


@frees_scratch
def calibrate_trees(
    spark: SparkSession, input_dir: str, max_trees: int | None = None
) -> DataFrame:
    """Correct the ensemble's bias with an outlier-robust tree regression of the label on the prediction."""
    forecasts_df = _read_forecast_log(spark, input_dir)
    model = TreeCalibrator(max_trees=max_trees).fit(forecasts_df)
    return model.transform(forecasts_df).select(
        "forecast_id", model.prediction, LABEL, model.output
    )


def forecast_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's signed, absolute and squared error for every logged forecast."""
    forecasts_df = _read_forecast_log(spark, input_dir).select(
        "forecast_id", *STATION_DAY_KEY, LABEL, *LOGGED_MODELS.values()
    )
    return metrics.with_error_columns(forecasts_df, LOGGED_MODELS).drop(
        *LOGGED_MODELS.values()
    )


def rmse_by_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the RMSE of each logged model in one pass, without fitting any models."""
    return metrics.compute_rmse(
        _read_comparable_forecasts(spark, input_dir), LOGGED_MODELS
    )


def mae_by_station(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's MAE per station, and rank the stations by forecast error."""
    return metrics.compute_mae_by_station(
        _read_comparable_forecasts(spark, input_dir), LOGGED_MODELS
    )


def mae_by_intensity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's MAE per rainfall intensity bucket, from dry to extreme."""
    return metrics.compute_mae_by_intensity(
        _read_comparable_forecasts(spark, input_dir), LOGGED_MODELS
    )


def worst_errors(spark: SparkSession, input_dir: str, count: int = 20) -> DataFrame:
    """Return the `count` forecasts with the largest ensemble error."""
    largest_errors_df = metrics.get_largest_errors(
        _read_forecast_log(spark, input_dir), "pred_ens", count, "forecast_id"
    )
    return largest_errors_df.select(
        "forecast_id", "error_rank", *STATION_DAY_KEY, LABEL, "pred_ens", "sq_err"
    )


def wet_class_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report accuracy and per-class precision, recall and F1 of the logged wet-day predictions."""
    return metrics.classification_report(_read_forecast_log(spark, input_dir))


def wet_ranking_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of the logged wet-day probabilities."""
    return metrics.compute_ranking_metrics(_read_forecast_log(spark, input_dir))
