"""Training data that is partitioned and binned once, then reused across fits."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.models.settings import GLOBAL_MAX_BINS, VALIDATION_FRACTION
from gaugecast.schema import STATION_DAY_KEY
from gaugecast.sources.storage import collect_as_arrow, materialize, scratch_scope

# Number of folds (the `part` column). The validation fold rotates through them.
N_FOLDS = round(1 / VALIDATION_FRACTION)
NO_FOLD = -1

# Partition count and partition size both grow with the row count, with the size scaling between these bounds.
MIN_ROWS_PER_PARTITION = 8_000
MAX_ROWS_PER_PARTITION = 1_000_000

# Approximate number of rows sampled per bin to compute the bin centres.
SAMPLED_ROWS_PER_BIN = 128

# MLlib needs sorted rows at eight bytes per feature, and caches its own copy for every stage. At or above this
# many station-days, rows are packed into blocks instead, at one byte per feature for up to 256 bins.
MIN_ROWS_FOR_BLOCKS = 500_000
ROWS_PER_BLOCK = 30_000

# Blocks are distributed across all cores, subject to these bounds on the rows per task.
MIN_BLOCKED_ROWS_PER_TASK = 250_000
MAX_BLOCKED_ROWS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows of binned `features`, `label`, `weight` and `part` (the fold), with row counts per fold."""

    rows: DataFrame
    part_sizes: dict[int, int]
    max_bins: int
    only_label: float | None

    @property
    def count(self) -> int:
        return sum(self.part_sizes.values())


@dataclass(frozen=True)
class BlockTrainingSet(TrainingSet):
    """A training set that stores one `Block` per row. `thresholds` holds the bin edges of each feature."""

    thresholds: Sequence[np.ndarray]


class Block(NamedTuple):
    """A columnar batch of examples. `bins` has one row per example, and `draw` is the key hash used for sampling."""

    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray
    part: np.ndarray
    draw: np.ndarray

    @classmethod
    def schema(cls, *metrics: str) -> str:
        """Return the DDL schema of the batches produced by `as_batch`."""
        return ", ".join(
            [
                *(f"{name} binary" for name in cls._fields),
                *(f"{name} double" for name in metrics),
            ]
        )

    def as_batch(self, **metrics: float) -> pa.RecordBatch:
        """Serialize the block to a single-row batch, with an extra column for each of `metrics`."""
        serialized = {
            name: [values.tobytes()] for name, values in self._asdict().items()
        }
        return pa.record_batch(
            serialized | {name: [float(value)] for name, value in metrics.items()}
        )

    @classmethod
    def read(
        cls, batches: Iterator[pa.RecordBatch], n_features: int
    ) -> Iterator["Block"]:
        """Deserialize blocks written by `as_batch`, with `n_features` features per example."""
        for batch in batches:
            for row in zip(*batch.select(cls._fields).columns):
                bins, *doubles, fold, key_hash = (value.as_buffer() for value in row)
                bins = np.frombuffer(
                    bins, f"u{len(bins) // (len(fold) * n_features)}"
                ).reshape(-1, n_features)
                yield cls(
                    bins,
                    *map(np.frombuffer, doubles),
                    np.frombuffer(fold, "i1"),
                    np.frombuffer(key_hash, "u4"),
                )


def compute_bin_centres(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return up to `max_bins` bin centres, combining quantiles of all values with quantiles of the distinct values.

    Equal-frequency binning alone would put all heavy rainfall in a single bin.
    """
    distinct = np.unique(values)
    if len(distinct) <= max_bins:
        return distinct
    row_quantiles = np.unique(
        np.quantile(values, np.linspace(0, 1, max_bins // 2), method="nearest")
    )
    distinct_quantiles = np.quantile(
        distinct, np.linspace(1, 0, max_bins - len(row_quantiles)), method="nearest"
    )
    return np.union1d(row_quantiles, distinct_quantiles)


def _to_matrix(inputs: pa.Array) -> np.ndarray:
    return inputs.flatten().to_numpy().astype(np.float64).reshape(len(inputs), -1)


def _bin_features(inputs: Column, sample: pa.Array, max_bins: int) -> Column:
    """Replace each feature value with the nearest centre from `compute_bin_centres`.

    MLlib splits at the midpoint between values, which coincides with the bin edges. Trees trained on
    binned features therefore score raw features identically, so a fitted model does not need the bins.
    """
    bin_centres = (
        [compute_bin_centres(values, max_bins) for values in _to_matrix(sample).T]
        if len(sample)
        else []
    )

    def quantize(batch: pa.Array) -> pa.Array:
        columns = zip(bin_centres, _to_matrix(batch).T)
        binned = np.column_stack(
            [
                centres[np.searchsorted((centres[:-1] + centres[1:]) / 2, values)]
                for centres, values in columns
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, binned.size + 1, len(bin_centres), np.int32), binned.ravel()
        )

    return F.arrow_udf(quantize, "array<double>")(inputs)


def _is_sampled(key: Sequence[str], count: int, max_bins: int) -> Column:
    return (
        F.pmod(F.xxhash64(*key), F.lit(max(count, 1))) < SAMPLED_ROWS_PER_BIN * max_bins
    )


def laid_out_examples(
    examples: DataFrame, key: Sequence[str], count: int, max_bins: int
) -> TrainingSet:
    """Build a `TrainingSet` from `count` rows of `inputs`, `label`, `weight` and `part`.

    MLlib samples rows per partition, so the rows are partitioned and sorted by their unique `key`, with
    a partition count that depends only on `count`. This keeps sampling deterministic regardless of
    input order, other fits, cluster size or executor loss.
    """
    n_partitions = math.ceil(
        max(
            math.sqrt(count / MIN_ROWS_PER_PARTITION), count / MAX_ROWS_PER_PARTITION, 1
        )
    )
    passthrough_cols = [
        *(F.col(name).cast("double") for name in ("label", "weight")),
        "part",
    ]
    is_sampled = _is_sampled(key, count, max_bins)
    with scratch_scope(examples.sparkSession) as scope:
        raw_df = materialize(
            examples.select(*dict.fromkeys([*key, "inputs", "label", "weight", "part"]))
            .repartition(n_partitions, *key)
            .sortWithinPartitions(*key)
            .select("inputs", *passthrough_cols, is_sampled.alias("is_sampled"))
        )
        sample = (
            raw_df.where("is_sampled")
            .select("inputs")
            .toArrow()["inputs"]
            .combine_chunks()
        )
        features = array_to_vector(
            _bin_features(F.col("inputs"), sample, max_bins)
        ).alias("features")
        binned_df = scope.keep(materialize(raw_df.select(features, *passthrough_cols)))
    fold_stats = (
        binned_df.groupBy("part")
        .agg(F.count("*"), F.min("label"), F.max("label"))
        .collect()
    )
    labels = {
        label for _, _, *label_bounds in fold_stats for label in label_bounds
    } or {0.0}
    fold_sizes = {fold: size for fold, size, *_ in sorted(fold_stats)}
    return TrainingSet(
        binned_df, fold_sizes, max_bins, labels.pop() if len(labels) == 1 else None
    )


def _rebatch(batches: Iterator[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Concatenate `batches` into tables of at least `n_rows` rows. The last table may be smaller."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= n_rows:
            yield pa.Table.from_batches(pending)
            pending = []
    if sum(map(len, pending)):
        yield pa.Table.from_batches(pending)


def examples_in_blocks(
    examples: DataFrame, key: Sequence[str], count: int, max_bins: int
) -> BlockTrainingSet:
    """Build a `BlockTrainingSet` with the same input schema and binning as `laid_out_examples`.

    The input is evaluated twice, to compute the bin edges and to apply them, so unbinned rows are never stored.
    """
    sample = collect_as_arrow(
        examples.where(_is_sampled(key, count, max_bins)).select("inputs")
    )["inputs"].combine_chunks()
    bin_centres = [
        compute_bin_centres(values, max_bins) for values in _to_matrix(sample).T
    ]
    thresholds = [(centres[:-1] + centres[1:]) / 2 for centres in bin_centres]
    n_rows = ROWS_PER_BLOCK
    fold_size_cols = [f"in_part_{fold}" for fold in range(N_FOLDS)]

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, n_rows):
            bins = np.empty(
                (len(table), len(thresholds)), np.min_scalar_type(max_bins - 1)
            )
            for feature_idx, values in enumerate(
                _to_matrix(table["inputs"].combine_chunks()).T
            ):
                bins[:, feature_idx] = np.searchsorted(thresholds[feature_idx], values)
            label, weight, fold, key_hash = (
                table[name].to_numpy() for name in ("label", "weight", "part", "draw")
            )
            block = Block(
                bins,
                label,
                weight,
                np.zeros(len(table)),
                fold.astype("i1"),
                key_hash.astype("u4"),
            )
            fold_sizes = dict(zip(fold_size_cols, np.bincount(fold, minlength=N_FOLDS)))
            yield block.as_batch(least=label.min(), most=label.max(), **fold_sizes)

    double_cols = [F.col(name).cast("double") for name in ("label", "weight")]
    projected_df = examples.select(
        "inputs", *double_cols, "part", F.xxhash64(*key).alias("draw")
    )
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        count // MIN_BLOCKED_ROWS_PER_TASK,
        n_cores * math.ceil(count / (n_cores * MAX_BLOCKED_ROWS_PER_TASK)),
    )
    blocks_df = materialize(
        projected_df.mapInArrow(
            pack_blocks, Block.schema("least", "most", *fold_size_cols)
        ).repartition(n_tasks or 1)
    )
    min_label, max_label, *fold_sizes = blocks_df.agg(
        F.min("least"), F.max("most"), *map(F.sum, fold_size_cols)
    ).first()
    fold_sizes = {fold: int(size) for fold, size in enumerate(fold_sizes) if size}
    return BlockTrainingSet(
        blocks_df.select(*Block._fields),
        fold_sizes,
        max_bins,
        min_label if min_label == max_label else None,
        thresholds,
    )


def build_training_set(
    rows: DataFrame,
    prepared_df: DataFrame,
    inputs: Column,
    label: Column,
    weight: Column | None = None,
    max_bins: int = GLOBAL_MAX_BINS,
) -> TrainingSet:
    """Build a `TrainingSet` from the labelled station-days in `rows`, using block storage for large inputs.

    Folds are contiguous date ranges. Weather is correlated across stations, so validating on other rows
    from a training date would leak information. `prepared_df` holds the same rows with their `inputs`.
    """
    date_counts = sorted(
        rows.where(label.isNotNull()).groupBy("date").count().collect()
    )
    cumulative_counts = list(accumulate((count for _, count in date_counts), initial=0))
    fold_end_dates = {
        N_FOLDS * offset // cumulative_counts[-1]: date
        for (date, _), offset in zip(date_counts, cumulative_counts)
    }
    columns = {
        "inputs": inputs,
        "label": label,
        "weight": F.lit(1) if weight is None else weight,
        "part": sum(
            (
                (F.col("date") > end_date).cast("int")
                for end_date in fold_end_dates.values()
            ),
            F.lit(0),
        ),
    }
    build_fn = (
        examples_in_blocks
        if cumulative_counts[-1] >= MIN_ROWS_FOR_BLOCKS
        else laid_out_examples
    )
    return build_fn(
        prepared_df.where(label.isNotNull()).withColumns(columns),
        STATION_DAY_KEY,
        cumulative_counts[-1],
        max_bins,
    )
