"""Test staged gradient boosting against results that can be computed by hand."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from gaugecast.models import trees
from gaugecast.models.base import DataclassModel
from gaugecast.models.examples import compute_bin_centres, build_training_set
from gaugecast.models.losses import LOGISTIC, SQUARED, HuberLoss
from gaugecast.models.preparation import to_feature_array
from gaugecast.models.settings import TreeSettings
from gaugecast.models.trees import BoostingStage, fit_boosted_trees
from gaugecast.session import run_concurrently, create_small_dataframe


def make_examples(spark, x, label, max_bins=128):
    """Return a DataFrame with one row per day and the training set built from it."""
    raw_df = create_small_dataframe(
        spark,
        list(zip(range(len(x)), map(float, x), map(float, label))),
        "id int, x double, y double",
    )
    df = raw_df.select(
        "*", F.lit("A").alias("location"), F.date_from_unix_date("id").alias("date")
    )
    df = df.withColumn("inputs", to_feature_array(["x"]))
    return df, build_training_set(
        df, df, F.col("inputs"), F.col("y"), max_bins=max_bins
    )


def collect_predictions(model, df):
    return [row.prediction for row in sorted(model.transform(df).collect())]


def test_early_stopping_selects_tree_count_without_refitting(spark, monkeypatch):
    trees_per_fit = []
    original_fit = RandomForestRegressor._fit

    def counting_fit(estimator, df):
        trees_per_fit.append(estimator.getNumTrees())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "_fit", counting_fit)
    x = np.arange(3000) % 50
    noise = np.random.default_rng(0).uniform(-1, 1, 3000)
    settings = TreeSettings(
        max_depth=1, learning_rate=0.4, n_trees=4000, tolerance=0.02, patience=3
    )
    trees_per_model = []
    for label in (noise, x / 5 + noise):
        _, training_set = make_examples(spark, x, label)
        assert training_set.part_sizes == dict.fromkeys(range(5), 600)
        trees_per_model.append(fit_boosted_trees(training_set, settings).n_trees)
    assert trees_per_model[0] == 1 and 5 < trees_per_model[1] < 100
    assert sum(trees_per_fit) == sum(trees_per_model) + 2 * settings.patience
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize(
    ("patience", "n_kept", "n_grown"), [(2, 12, 13), (4, 12, 14), (6, 15, 18)]
)
def test_early_stopping_patience_applies_to_late_stages(
    spark, monkeypatch, patience, n_kept, n_grown
):
    gains = iter([*[0.1] * 12, -0.01, 0.001, 0.1, *[0.001] * 10])
    monkeypatch.setattr(
        trees,
        "_stages",
        lambda *_: (BoostingStage(None, 2, 0.1, gain) for gain in gains),
    )
    monkeypatch.setattr(trees, "_as_one_model", lambda _, stages: stages)
    model = fit_boosted_trees(
        make_examples(spark, [0, 1], [0, 1])[1],
        TreeSettings(max_depth=1, patience=patience),
    )
    assert (len(model.model), 25 - len(list(gains))) == (n_kept, n_grown)


def mean_step(label, margin):
    return label.mean() - margin


def newton_step(label, margin):
    probability = 1 / (1 + math.exp(-margin))
    return (label - probability).mean() / (probability * (1 - probability))


def reweighted_step(label, margin):
    return np.average(
        label - margin,
        weights=np.minimum(1, 0.3 / np.maximum(abs(label - margin), 1e-9)),
    )


@pytest.mark.parametrize(
    ("loss", "step"),
    [(SQUARED, mean_step), (LOGISTIC, newton_step), (HuberLoss(0.3), reweighted_step)],
)
def test_each_stage_fits_residuals_of_its_training_folds(
    spark, monkeypatch, tmp_path, loss, step
):
    x = np.arange(500) % 2
    fold = np.arange(500) // 100
    label = (np.random.default_rng(1).random(500) < 0.1 + 0.7 * x).astype(float)
    df, training_set = make_examples(spark, x, label)
    original_stages = trees._stages
    monkeypatch.setattr(
        trees,
        "_stages",
        lambda *args: (stage._replace(gain=1) for stage in original_stages(*args)),
    )
    monkeypatch.setattr(trees, "STAGES_PER_CHECKPOINT", 2)
    model = fit_boosted_trees(
        training_set, TreeSettings(max_depth=1, learning_rate=0.2, n_trees=9), loss
    )

    margins = np.zeros(2)
    for weight, holdout_fold in [(1, None), (0.4, 4), (0.4, 3), (0.4, 2), (0.2, 1)]:
        margins += [
            weight * step(label[(x == value) & (fold != holdout_fold)], margins[value])
            for value in (0, 1)
        ]
    expected = 1 / (1 + np.exp(-margins)) if loss == LOGISTIC else margins
    assert model.n_trees == 9 and collect_predictions(model, df) == pytest.approx(
        expected[x]
    )
    model.save(f"{tmp_path}/model")
    loaded = DataclassModel.load(f"{tmp_path}/model")
    assert (loaded.loss, loaded.settings) == (
        loss,
        model.settings,
    ) and collect_predictions(loaded, df) == collect_predictions(model, df)


def test_bins_separate_tail_values_and_raw_and_binned_predictions_match(spark):
    x = (
        np.random.default_rng(2).exponential(size=2000) ** 3
        * (np.arange(2000) % 4 == 0)
    ).round(1)
    centres = compute_bin_centres(x, 32)
    assert len(centres) <= 32 and (centres[0], centres[-1]) == (0, x.max())
    assert (centres > np.quantile(x, 31 / 32)).sum() >= 4
    df, training_set = make_examples(spark, x, np.log1p(x), max_bins=32)
    model = fit_boosted_trees(training_set, TreeSettings(max_depth=4, n_trees=5))
    binned_df = training_set.rows.select(
        vector_to_array(F.col("features")).alias("inputs")
    )
    assert binned_df.distinct().count() <= 32 and sorted(
        collect_predictions(model, binned_df)
    ) == sorted(collect_predictions(model, df))


def test_boosting_stops_on_perfect_fit_with_single_or_multiple_folds(spark):
    df, multi_fold = make_examples(spark, [0, 1] * 5, [0, 4] * 5)
    single_fold = replace(
        multi_fold,
        rows=multi_fold.rows.withColumn("part", F.lit(0)),
        part_sizes={0: 10},
    )
    for training_set in (multi_fold, single_fold):
        model = fit_boosted_trees(
            training_set, TreeSettings(max_depth=2, learning_rate=0.05)
        )
        assert model.n_trees == 8 and collect_predictions(model, df) == [0, 4] * 5


def test_large_fits_run_serially_without_caching_and_give_same_predictions(
    spark, monkeypatch
):
    x = np.arange(300) % 20
    df, training_set = make_examples(spark, x, x + np.random.default_rng(3).random(300))
    settings = TreeSettings(max_depth=1, learning_rate=0.4, n_trees=3, row_share=0.8)
    expected = collect_predictions(fit_boosted_trees(training_set, settings), df)
    original_fit = RandomForestRegressor._fit
    active_fits = []
    snapshots = []

    def recording_fit(estimator, train_df):
        active_fits.append(estimator)
        forest = original_fit(estimator, train_df)
        snapshots.append(
            (
                len(active_fits),
                spark._jsparkSession.sharedState().cacheManager().isEmpty(),
            )
        )
        active_fits.pop()
        return forest

    monkeypatch.setattr(RandomForestRegressor, "_fit", recording_fit)
    monkeypatch.setattr(trees, "LARGE_ROWS_PER_CORE", 0)
    models = run_concurrently(
        spark, *[lambda: fit_boosted_trees(training_set, settings)] * 2
    )
    assert (
        snapshots == [(1, True)] * 6
        and [collect_predictions(model, df) for model in models] == [expected] * 2
    )
