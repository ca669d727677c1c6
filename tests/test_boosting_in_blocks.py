"""Test that large training sets are packed into blocks and produce the same trees as MLlib."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugecast.models import examples as layouts
from gaugecast.models import histograms
from gaugecast.models.base import DataclassModel
from gaugecast.models.examples import NO_FOLD, BlockTrainingSet, build_training_set
from gaugecast.models.losses import LOGISTIC, SQUARED, HuberLoss
from gaugecast.models.preparation import to_feature_array
from gaugecast.models.settings import TreeSettings
from gaugecast.models.trees import fit_boosted_trees
from gaugecast.session import session_setting
from gaugecast.sources.storage import get_app_checkpoint_dir

N_ROWS = 3000
ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def rows(spark):
    rng = np.random.default_rng(4)
    a = rng.integers(20, size=N_ROWS)
    b = rng.exponential(size=N_ROWS)
    c = rng.normal(size=N_ROWS)
    y = np.sin(a / 3) + np.log1p(b) * (c > 0) + rng.normal(0, 0.3, N_ROWS)
    columns = {
        "a": a,
        "b": b,
        "c": pa.array(c, mask=c > 1.5),
        "y": y,
        "w": rng.integers(1, 4, N_ROWS),
    }
    df = spark.createDataFrame(
        pa.table({"id": np.arange(N_ROWS, dtype=np.int32), **columns})
    )
    keyed_df = df.withColumns(
        {"location": F.lit("A"), "date": F.date_from_unix_date("id")}
    )
    return keyed_df.withColumn("inputs", to_feature_array(["a", "b", "c"]))


@pytest.fixture
def in_blocks(spark, monkeypatch):
    def build_block_training_set(df, label, max_bins=32, rows_per_block=100):
        with monkeypatch.context() as patch, session_setting(
            spark, ARROW_BATCH_SIZE_SETTING, "60"
        ):
            patch.setattr(layouts, "MIN_ROWS_FOR_BLOCKS", N_ROWS)
            patch.setattr(layouts, "ROWS_PER_BLOCK", rows_per_block)
            patch.setattr(layouts, "MIN_BLOCKED_ROWS_PER_TASK", 10 * rows_per_block)
            training_set = build_training_set(
                df, df, F.col("inputs"), label, F.col("w"), max_bins
            )
        assert isinstance(training_set, BlockTrainingSet)
        return training_set

    return build_block_training_set


def collect_predictions(model, df):
    return [row.prediction for row in sorted(model.transform(df).collect())]


def bytes_on_disk(spark):
    return sum(
        file.stat().st_size
        for file in Path(get_app_checkpoint_dir(spark).removeprefix("file:")).rglob(
            "part-*"
        )
    )


@pytest.mark.parametrize(
    ("loss", "max_bins"), [(SQUARED, 32), (LOGISTIC, 32), (HuberLoss(0.3), 300)]
)
def test_block_training_matches_mllib_without_subsampling(
    rows, in_blocks, tmp_path, loss, max_bins
):
    label = (F.col("y") > 0.5).cast("int") if loss == LOGISTIC else F.col("y")
    settings = TreeSettings(
        max_depth=3, min_leaf_weight=30, min_gain=20.0, learning_rate=0.4, n_trees=3
    )
    row_set = build_training_set(
        rows, rows, F.col("inputs"), label, F.col("w"), max_bins
    )
    block_set = in_blocks(rows, label, max_bins)
    model = fit_boosted_trees(block_set, settings, loss)
    expected = fit_boosted_trees(row_set, settings, loss)
    assert (
        block_set.part_sizes == row_set.part_sizes
        and model.n_trees == expected.n_trees > 1
    )
    assert collect_predictions(model, rows) == pytest.approx(
        collect_predictions(expected, rows), abs=1e-9
    )
    model.save(f"{tmp_path}/model")
    assert collect_predictions(
        DataclassModel.load(f"{tmp_path}/model"), rows
    ) == collect_predictions(model, rows)


def test_subsampled_trees_are_independent_of_partitioning(rows, in_blocks, monkeypatch):
    settings = TreeSettings(
        max_depth=3, row_share=0.7, column_share=0.6, learning_rate=0.2, n_trees=4
    )
    expected = collect_predictions(
        fit_boosted_trees(in_blocks(rows, F.col("y")), settings), rows
    )
    monkeypatch.setattr(histograms, "MAX_UNMERGED_BYTES", 0)
    repartitioned = in_blocks(rows.repartition(5, "b"), F.col("y"), rows_per_block=70)
    assert (
        collect_predictions(fit_boosted_trees(repartitioned, settings), rows)
        == expected
    )


def test_each_tree_samples_rows_independently(rows, in_blocks, monkeypatch):
    counts = []
    monkeypatch.setattr(
        histograms.HistogramBooster,
        "_split",
        lambda *args: counts.append(args[3][2].sum() / 3),
    )
    settings = TreeSettings(max_depth=1, row_share=0.7)
    training_set = in_blocks(rows, F.col("y"))
    histograms.HistogramBooster(training_set, settings, SQUARED).grow(4, 1, NO_FOLD)
    histograms.HistogramBooster(
        training_set, replace(settings, row_share=1.0), SQUARED
    ).grow(1, 1, 2)
    assert counts.pop() == 0.8 * N_ROWS
    assert (
        counts == pytest.approx([0.7 * N_ROWS] * 4, rel=0.05) and len(set(counts)) > 1
    )


def test_block_layout_uses_under_a_third_of_row_layout_disk_space(
    spark, rows, in_blocks
):
    wide_df = rows.withColumn(
        "inputs",
        F.array(*[F.sin(F.col("b") * 100 * k).cast("float") for k in range(1, 61)]),
    )
    initial_bytes = bytes_on_disk(spark)
    block_set = in_blocks(
        wide_df.coalesce(1), F.lit(2.0), max_bins=128, rows_per_block=N_ROWS
    )
    bytes_after_blocks = bytes_on_disk(spark)
    row_set = build_training_set(
        wide_df, wide_df, F.col("inputs"), F.lit(2.0), F.col("w")
    )
    assert (
        3 * (bytes_after_blocks - initial_bytes)
        < bytes_on_disk(spark) - bytes_after_blocks
    )
    assert block_set.only_label == row_set.only_label == 2
