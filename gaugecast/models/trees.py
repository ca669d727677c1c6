"""Stage-wise gradient boosting with MLlib as the tree learner.

MLlib's own booster does not support warm starts, and scans all rows for each level of each tree.
Here a *stage* is one MLlib fit that trains several trees in parallel on the residuals of the
previous stages, so the trees share their scans. Each stage after the first holds out a different
fold for validation. A single run therefore both selects the number of trees and trains on every
row, with no refit.

Training sets too large for MLlib's internal copies are stored in blocks. They go through the same stages, with
`histograms` training the trees by the same rules, and produce the same type of MLlib model.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing, nullcontext
from dataclasses import dataclass
from itertools import chain, cycle, pairwise
from threading import Lock
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.models.base import DataclassModel
from gaugecast.models.examples import NO_FOLD, BlockTrainingSet, TrainingSet
from gaugecast.models.histograms import HistogramBooster, Tree
from gaugecast.models.losses import SQUARED, Loss
from gaugecast.models.settings import SEED, TreeSettings
from gaugecast.sources.storage import ScratchRegistry, materialize, scratch_scope

# Stages are sized so that their trees' learning rates sum to about STAGE_STEP_SIZE, up to MAX_TREES_PER_STAGE trees.
STAGE_STEP_SIZE = 0.4
MAX_TREES_PER_STAGE = 8

# Every stage caches the rows with their margins, which keeps the cost per stage constant. The rows are
# also checkpointed at this interval to limit recomputation after an executor is lost.
STAGES_PER_CHECKPOINT = 8

# A fit with this many rows per core saturates the cluster, and MLlib's copy of the data fills executor memory.
# Such fits run one at a time and recompute their margins from the trees instead of caching another copy.
LARGE_ROWS_PER_CORE = 500_000
_LARGE_FIT_LOCK = Lock()


def log1p_rain(rain: Column) -> Column:
    """Transform rainfall to the training scale, ln(1 + rain). Negative values are clipped to 0."""
    return F.log1p(F.when(rain < 0, 0.0).otherwise(rain))


class BlockForest(NamedTuple):
    """Trees that split on bin indices, with the bin thresholds of each feature."""

    trees: Sequence[Tree]
    thresholds: Sequence[Sequence[float]]


class BoostingStage(NamedTuple):
    """A forest whose mean prediction is scaled by `step`. `gain` is the log ratio of validation loss before to after."""

    forest: RandomForestRegressionModel | BlockForest
    n_trees: int
    step: float
    gain: float


def fit_boosted_trees(
    examples: TrainingSet, settings: TreeSettings, loss: Loss = SQUARED
) -> "FittedTrees":
    """Fit boosted trees with early stopping.

    Training stops once `patience` consecutive trees fail to improve the loss by `tolerance` per tree.
    Those trees are discarded.
    """
    if examples.only_label is not None:
        return FittedTrees(None, examples.only_label, loss, settings)
    spark, stages, pending_stages, net_gain = examples.rows.sparkSession, [], [], 0.0
    fit_stages = (
        _fit_block_stages if isinstance(examples, BlockTrainingSet) else _stages
    )
    with scratch_scope(spark) as scope, closing(
        fit_stages(examples, settings, loss, scope)
    ) as stage_iter:
        for stage in stage_iter:
            pending_stages.append(stage)
            net_gain += stage.gain - stage.n_trees * math.log1p(settings.tolerance)
            if net_gain > 0 or not stages:
                stages, pending_stages, net_gain = stages + pending_stages, [], 0.0
            elif sum(stage.n_trees for stage in pending_stages) >= settings.patience:
                break
    return FittedTrees(_as_one_model(spark, stages), None, loss, settings)


def _stage_sizes(settings: TreeSettings) -> Iterator[tuple[int, float]]:
    """Yield the tree count and total tree weight of each stage.

    Like the first tree of MLlib's booster, the first stage has weight 1 and replaces a constant initial prediction.
    """
    trees_per_stage = min(
        max(round(STAGE_STEP_SIZE / settings.learning_rate), 1), MAX_TREES_PER_STAGE
    )
    for n_fitted in range(0, settings.n_trees, trees_per_stage):
        n_trees = min(trees_per_stage, settings.n_trees - n_fitted)
        yield n_trees, n_trees * settings.learning_rate if n_fitted else 1.0


def _iter_validation_folds(examples: TrainingSet) -> Iterator[int]:
    """Iterate over each stage's holdout fold: `NO_FOLD`, then a cycle of the folds, latest first, if there are several."""
    folds = (
        sorted(examples.part_sizes, reverse=True)
        if len(examples.part_sizes) > 1
        else [NO_FOLD]
    )
    return chain([NO_FOLD], cycle(folds))


def _log_improvement(before: float, after: float) -> float:
    return math.log(before or math.ulp(0)) - math.log(after or math.ulp(0))


def _fit_block_stages(
    examples: BlockTrainingSet,
    settings: TreeSettings,
    loss: Loss,
    scope: ScratchRegistry,
) -> Iterator[BoostingStage]:
    """Block-based equivalent of `_stages`. Nothing is cached, and only the latest margins are kept on disk."""
    booster = HistogramBooster(examples, settings, loss)
    for stage_index, ((n_trees, step), val_fold) in enumerate(
        zip(_stage_sizes(settings), _iter_validation_folds(examples))
    ):
        trees = booster.grow(n_trees, SEED + stage_index, val_fold)
        gain = _log_improvement(*booster.add(trees, step, val_fold))
        scope.free_all_but(booster.rows)
        yield BoostingStage(
            BlockForest(trees, examples.thresholds), n_trees, step, gain
        )


def _stages(
    examples: TrainingSet, settings: TreeSettings, loss: Loss, scope: ScratchRegistry
) -> Iterator[BoostingStage]:
    """Fit and yield each stage, validating on the latest fold first. With a single fold, use the training loss."""
    label, weight, margin, fold = map(F.col, ("label", "weight", "margin", "part"))
    residual = loss.residual(label, margin)
    fit_weight = weight * loss.emphasis(label, margin)
    losses = [
        weight * loss.value(label, F.col(name)) for name in ("earlier_margin", "margin")
    ]
    fold_pairs = pairwise(_iter_validation_folds(examples))
    df = examples.rows.withColumn("margin", F.lit(0.0))
    cached_dfs = []
    (total_fit_weight,) = df.agg(F.sum(fit_weight)).first()
    is_large = (
        examples.count
        >= LARGE_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    try:
        for stage_index, ((n_trees, step), (val_fold, next_val_fold)) in enumerate(
            zip(_stage_sizes(settings), fold_pairs)
        ):
            if stage_index and stage_index % STAGES_PER_CHECKPOINT == 0:
                df = materialize(df)
                scope.free_all_but(df)
            regressor = (
                _build_forest_regressor(examples, settings, total_fit_weight)
                .setNumTrees(n_trees)
                .setSeed(SEED + stage_index)
            )
            with _LARGE_FIT_LOCK if is_large else nullcontext():
                forest = regressor.fit(
                    df.where(fold != val_fold).withColumns(
                        {"label": residual, "weight": fit_weight}
                    )
                )
            margin_updates = {
                "earlier_margin": margin,
                "margin": margin + step * F.col("prediction"),
            }
            df = forest.transform(df).withColumns(margin_updates).drop("prediction")
            if not is_large:
                cached_dfs.append(df.persist())
            loss_before, loss_after, total_fit_weight = df.agg(
                *[
                    F.sum(
                        row_loss
                        if val_fold == NO_FOLD
                        else F.when(fold == val_fold, row_loss)
                    )
                    for row_loss in losses
                ],
                F.sum(F.when(fold != next_val_fold, fit_weight)),
            ).first()
            if len(cached_dfs) > 1:
                cached_dfs.pop(0).unpersist()
            yield BoostingStage(
                forest, n_trees, step, _log_improvement(loss_before, loss_after)
            )
    finally:
        for df in cached_dfs:
            df.unpersist()


def _build_forest_regressor(
    examples: TrainingSet, settings: TreeSettings, total_weight: float
) -> RandomForestRegressor:
    """Build the regressor for one stage.

    `min_leaf_weight` applies to both the row count and the weight of a leaf. MLlib measures gain
    per row and has no regularization penalties.
    """
    return RandomForestRegressor(
        weightCol="weight",
        bootstrap=False,
        maxDepth=settings.max_depth,
        # MLlib reserves one bin for 0.
        maxBins=examples.max_bins + 1,
        minInstancesPerNode=settings.min_leaf_weight,
        minWeightFractionPerNode=min(
            0.999 * settings.min_leaf_weight / total_weight, 0.499
        ),
        minInfoGain=settings.min_gain / examples.count,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.column_share)),
    )


def _to_mllib_trees(
    spark: SparkSession, forest: RandomForestRegressionModel | BlockForest
) -> Sequence:
    """Convert a forest to MLlib JVM trees. `BlockForest` trees have splits and values, but no impurity statistics."""
    if not isinstance(forest, BlockForest):
        return forest._java_obj.trees()
    gateway = spark.sparkContext._gateway
    ml = spark._jvm.org.apache.spark.ml
    leaf_cls = ml.tree.LeafNode
    internal_cls = ml.tree.InternalNode
    split_cls = ml.tree.ContinuousSplit
    zeros = gateway.new_array(gateway.jvm.double, 3)
    empty_stats = spark._jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator(
        zeros, 0
    )

    def convert_node(tree: Tree, node_id: int):
        if node_id not in tree.splits:
            return leaf_cls(tree.values[node_id], 0.0, empty_stats)
        feature, last_bin = tree.splits[node_id]
        children = convert_node(tree, 2 * node_id), convert_node(tree, 2 * node_id + 1)
        threshold = float(forest.thresholds[feature][last_bin])
        return internal_cls(
            tree.values[node_id],
            0.0,
            0.0,
            *children,
            split_cls(feature, threshold),
            empty_stats,
        )

    model_cls = ml.regression.DecisionTreeRegressionModel
    return [
        model_cls(convert_node(tree, 1), len(forest.thresholds))
        for tree in forest.trees
    ]


def _as_one_model(
    spark: SparkSession, stages: Sequence[BoostingStage]
) -> GBTRegressionModel:
    """Combine all stages into one GBT model for scoring and saving. Only the JVM constructor accepts trees."""
    gateway = spark.sparkContext._gateway
    regression_pkg = spark._jvm.org.apache.spark.ml.regression
    weighted_trees = [
        (tree, stage.step / stage.n_trees)
        for stage in stages
        for tree in _to_mllib_trees(spark, stage.forest)
    ]
    trees = gateway.new_array(
        regression_pkg.DecisionTreeRegressionModel, len(weighted_trees)
    )
    weights = gateway.new_array(gateway.jvm.double, len(weighted_trees))
    for i, (tree, weight) in enumerate(weighted_trees):
        trees[i], weights[i] = tree, weight
    model = GBTRegressionModel(
        regression_pkg.GBTRegressionModel(trees[0].uid(), trees, weights)
    )
    return model.setFeaturesCol("_features").setPredictionCol("_margin")


@dataclass(eq=False)
class FittedTrees(DataclassModel):
    """A boosted model and its `settings`, or a `constant` if training had a single label value (0 if it had none)."""

    model: GBTRegressionModel | None
    constant: float | None
    loss: Loss
    settings: TreeSettings

    @property
    def n_trees(self) -> int:
        """Number of trees in the final model."""
        return 0 if self.model is None else self.model.getNumTrees

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.with_output(rows, F.col("inputs"), "prediction")

    def with_output(
        self, rows: DataFrame, inputs: Column, output_col: str
    ) -> DataFrame:
        """Score the feature array `inputs` and add the regression value or class 1 probability as `output_col`."""
        if self.model is None:
            return rows.withColumn(output_col, F.lit(self.constant))
        scored_df = self.model.transform(
            rows.withColumn("_features", array_to_vector(inputs))
        )
        return scored_df.select(
            *rows.drop(output_col).columns,
            self.loss.output(F.col("_margin")).alias(output_col, metadata={}),
        )
