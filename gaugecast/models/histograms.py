"""Level-wise, histogram-based tree training on a `BlockTrainingSet`.

In a single pass, tasks aggregate the row count, weight and weighted residual for each open node and bin.
Spark merges these histograms, whose size is independent of the row count, and splits are chosen from the
result. Only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction.
All sums are integer-valued and rows are sampled by key hash, so trees do not depend on partitioning or row order.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.models.examples import NO_FOLD, Block, BlockTrainingSet
from gaugecast.models.losses import Loss
from gaugecast.models.settings import TreeSettings
from gaugecast.sources.storage import collect_as_arrow, materialize

# A node's rows are aggregated in batches of this size to keep their bins in the CPU cache.
ROW_BATCH_SIZE = 1024
# Up to this total size, per-task histograms are merged on the driver to avoid a shuffle.
MAX_UNMERGED_BYTES = 16 * 2**20

# Integer sums are exact in double precision as long as they fit in this many bits.
_SUM_BITS = 52
_HISTOGRAM_SCHEMA = "tree long, node long, sums binary"
_METRIC_AGGREGATIONS = {
    "before": F.sum,
    "after": F.sum,
    "most_pull": F.max,
    "most_weight": F.max,
}


class Tree(NamedTuple):
    """A binary tree where node 1 is the root and node n has children 2n and 2n + 1.

    Each split is a pair of the feature index and the last bin routed to the left child.
    """

    splits: dict[int, tuple[int, int]]
    values: dict[int, float]


def _iter_node_masks(
    block: Block, trees: Sequence[Tree]
) -> Iterator[dict[int, np.ndarray]]:
    """For each tree, yield a mapping from node to a boolean mask of the rows in `block` that reach it."""
    get_feature_bins = cache(lambda feature: block.bins[:, feature].copy())
    for tree in trees:
        node_masks = {1: np.ones(len(block.label), bool)}
        for node, (feature, split_bin) in tree.splits.items():
            node_masks[2 * node] = node_masks[node] & (
                get_feature_bins(feature) <= split_bin
            )
            node_masks[2 * node + 1] = node_masks[node] ^ node_masks[2 * node]
        yield node_masks


def _merge_histograms(node: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(sums.as_buffer()) for sums in node["sums"])
    return pa.table(
        {"tree": node["tree"][:1], "node": node["node"][:1], "sums": [total.tobytes()]}
    )


class HistogramBooster:
    """State of a single boosting run. `rows` holds the training blocks with the current ensemble's margins."""

    def __init__(
        self, training_set: BlockTrainingSet, settings: TreeSettings, loss: Loss
    ):
        self.examples = training_set
        self.settings = settings
        self.loss = loss
        self.rows = training_set.rows
        bins_per_feature = [len(edges) + 1 for edges in training_set.thresholds]
        self.starts = np.cumsum([0, *bins_per_feature[:-1]])
        self.feature = np.repeat(np.arange(len(bins_per_feature)), bins_per_feature)
        self.n_tasks = training_set.rows.rdd.getNumPartitions()
        self._totals(self._moved([], 0.0, NO_FOLD))

    def grow(self, n_trees: int, seed: int, validation_fold: int) -> list[Tree]:
        """Fit `n_trees` trees in parallel to the current residuals, excluding `validation_fold`."""
        rng = np.random.default_rng(seed)
        trees = [Tree({}, {1: 0.0}) for _ in range(n_trees)]
        hash_multipliers = rng.integers(
            2**32, size=n_trees, dtype=np.uint32
        ) | np.uint32(1)
        parent_histograms = {(tree_idx, 1): None for tree_idx in range(n_trees)}
        for _ in range(self.settings.max_depth):
            histograms = self._histograms(
                trees, list(parent_histograms), hash_multipliers, validation_fold
            )
            histograms |= {
                (tree_idx, node ^ 1): sums - histograms[tree_idx, node]
                for (tree_idx, node), sums in parent_histograms.items()
                if node > 1
            }
            parent_histograms = {}
            for tree_idx, node in sorted(histograms):
                if smaller_child := self._split(
                    trees[tree_idx], node, histograms[tree_idx, node], rng
                ):
                    parent_histograms[tree_idx, smaller_child] = histograms[
                        tree_idx, node
                    ]
            if not parent_histograms:
                break
        return trees

    def add(
        self, trees: Sequence[Tree], step_size: float, validation_fold: int
    ) -> tuple[float, float]:
        """Add the trees' mean prediction, scaled by `step_size`, to the margins.

        Returns the loss before and after the update, on `validation_fold` or on all rows if it is `NO_FOLD`.
        """
        self.rows = materialize(
            self._moved(trees, step_size / len(trees), validation_fold)
        )
        return self._totals(self.rows)

    def _moved(
        self, trees: Sequence[Tree], tree_weight: float, validation_fold: int
    ) -> DataFrame:
        """Return the blocks with margins updated by `trees`, plus per-block metrics for `_METRIC_AGGREGATIONS`."""
        loss, n_features = self.loss, len(self.starts)

        def update_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in Block.read(batches, n_features):
                margin = block.margin.copy()
                for tree, node_masks in zip(trees, _iter_node_masks(block, trees)):
                    for leaf in node_masks.keys() - tree.splits.keys():
                        margin[np.flatnonzero(node_masks[leaf])] += (
                            tree_weight * tree.values[leaf]
                        )
                eval_weight = (
                    block.weight
                    if validation_fold == NO_FOLD
                    else block.weight * (block.part == validation_fold)
                )
                loss_before, _, _ = loss.of_arrays(block.label, block.margin)
                loss_after, residual, loss_weight = loss.of_arrays(block.label, margin)
                yield block._replace(margin=margin).as_batch(
                    before=(eval_weight * loss_before).sum(),
                    after=(eval_weight * loss_after).sum(),
                    most_pull=abs(block.weight * loss_weight * residual).max(),
                    most_weight=(block.weight * loss_weight).max(),
                )

        return self.rows.mapInArrow(update_margins, Block.schema(*_METRIC_AGGREGATIONS))

    def _totals(self, updated_df: DataFrame) -> tuple[float, float]:
        """Return the total loss before and after a margin update.

        Also sets `units` to the smallest fixed-point scales at which the next histograms sum exactly.
        """
        loss_before, loss_after, *maxima = updated_df.agg(
            *[agg_fn(name) for name, agg_fn in _METRIC_AGGREGATIONS.items()]
        ).first()
        self.units = [
            math.ldexp(1, math.frexp(max_value * self.examples.count)[1] - _SUM_BITS)
            for max_value in maxima
        ]
        return loss_before, loss_after

    def _histograms(
        self,
        trees: Sequence[Tree],
        node_keys: Sequence[tuple[int, int]],
        hash_multipliers: np.ndarray,
        validation_fold: int,
    ) -> dict[tuple[int, int], np.ndarray]:
        """Sum the weighted residuals, weights and counts of sampled rows per bin, for each (tree, node) in `node_keys`.

        Most rows are sampled, so each root histogram is derived by subtracting the tree's out-of-bag rows
        from a histogram of all training rows, which is computed once and shared across trees.
        """
        loss, bin_offsets, n_bins, (gradient_unit, weight_unit) = (
            self.loss,
            self.starts,
            len(self.feature),
            self.units,
        )
        sample_threshold = math.ceil(self.settings.row_share * 2**32) - 1
        is_root_level = node_keys[0][1] == 1
        nodes_by_tree = [
            [node for tree_idx, node in node_keys if tree_idx == i]
            for i in range(len(trees))
        ]

        def build_partition_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bin_stats = defaultdict(
                lambda: (np.zeros(n_bins, complex), np.zeros(n_bins, np.int64))
            )
            for block in Block.read(batches, len(bin_offsets)):
                _, residual, loss_weight = loss.of_arrays(block.label, block.margin)
                weight = block.weight * loss_weight
                is_train = block.part != validation_fold
                # Pack weighted residual and weight into a complex number to accumulate both in one operation.
                packed_stats = np.rint(
                    weight * residual / gradient_unit
                ) + 1j * np.rint(weight / weight_unit)
                indices_by_key = (
                    {"all": np.flatnonzero(is_train)} if is_root_level else {}
                )
                for tree_idx, node_masks in enumerate(_iter_node_masks(block, trees)):
                    is_included = is_train & (
                        (block.draw * hash_multipliers[tree_idx] <= sample_threshold)
                        != is_root_level
                    )
                    indices_by_key |= {
                        (tree_idx, node): np.flatnonzero(node_masks[node] & is_included)
                        for node in nodes_by_tree[tree_idx]
                    }
                for key, row_indices in indices_by_key.items():
                    sums, counts = bin_stats[key]
                    for start in range(0, len(row_indices), ROW_BATCH_SIZE):
                        batch_indices = row_indices[start : start + ROW_BATCH_SIZE]
                        bin_indices = (
                            block.bins.take(batch_indices, axis=0) + bin_offsets
                        ).ravel()
                        np.add.at(
                            sums,
                            bin_indices,
                            packed_stats.take(batch_indices).repeat(len(bin_offsets)),
                        )
                        counts += np.bincount(bin_indices, minlength=n_bins)

            def stack_stats(key: object) -> np.ndarray:
                return np.stack(
                    [bin_stats[key][0].real, bin_stats[key][0].imag, bin_stats[key][1]]
                )

            for tree_idx, nodes in enumerate(nodes_by_tree):
                if sums := [
                    (
                        stack_stats("all") - stack_stats((tree_idx, 1))
                        if is_root_level
                        else stack_stats((tree_idx, node))
                    )
                    for node in nodes
                ]:
                    yield pa.record_batch(
                        {
                            "tree": [tree_idx] * len(nodes),
                            "node": nodes,
                            "sums": [*map(bytes, sums)],
                        }
                    )

        histograms_df = self.rows.mapInArrow(
            build_partition_histograms, _HISTOGRAM_SCHEMA
        )
        if self.n_tasks * len(node_keys) * 3 * 8 * n_bins > MAX_UNMERGED_BYTES:
            histograms_df = histograms_df.groupBy("tree", "node").applyInArrow(
                _merge_histograms, _HISTOGRAM_SCHEMA
            )
        histograms = dict.fromkeys(node_keys, 0.0)
        for tree_idx, node, sums in zip(*collect_as_arrow(histograms_df).columns):
            histograms[tree_idx.as_py(), node.as_py()] += np.frombuffer(
                sums.as_buffer()
            ).reshape(3, n_bins)
        return histograms

    def _split(
        self, tree: Tree, node: int, histogram: np.ndarray, rng: np.random.Generator
    ) -> int | None:
        """Set the value of `node` and apply its best split, using the same rules as `trees._build_forest_regressor`.

        Returns the child with fewer rows, or None if the node is not split.
        """
        settings = self.settings
        n_features = len(self.starts)
        int_histogram = histogram.astype(np.int64)
        total = int_histogram[:, self.feature == 0].sum(axis=1, keepdims=True)
        left = int_histogram.cumsum(axis=1) - self.feature * total
        left, right, total = (
            sums * np.c_[[*self.units, 1]] for sums in (left, total - left, total)
        )
        (residual_sum,), (weight_sum,), _ = total
        if not weight_sum:
            return None
        tree.values[node] = float(residual_sum / weight_sum)
        _, min_child_weight, min_child_rows = np.minimum(left, right)
        is_feature_sampled = rng.permutation(n_features) < math.ceil(
            settings.column_share * n_features
        )
        meets_leaf_minimum = (min_child_rows >= settings.min_leaf_weight) & (
            min_child_weight > 0.999 * settings.min_leaf_weight
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            means = left[0] / left[1], right[0] / right[1]
            gains = left[1] * right[1] * ((means[0] - means[1]) / weight_sum) ** 2
        gains = np.where(
            is_feature_sampled[self.feature] & meets_leaf_minimum, gains, 0
        )
        best_bin = gains.argmax()
        if (
            not gains[best_bin]
            or gains[best_bin] < settings.min_gain / self.examples.count
        ):
            return None
        tree.splits[node] = int(self.feature[best_bin]), int(
            best_bin - self.starts[self.feature[best_bin]]
        )
        tree.values.update(
            {2 * node + side: float(mean[best_bin]) for side, mean in enumerate(means)}
        )
        return 2 * node + int(right[2, best_bin] < left[2, best_bin])
