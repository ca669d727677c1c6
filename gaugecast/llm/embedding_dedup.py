"""Detect near-duplicate vectors with a subspace pigeonhole similarity join, which has no false negatives.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. After a
random rotation, vectors are split into low-dimensional blocks, and a matching pair must be within
the per-block share of that bound in at least one block. Each block is range-joined, and a candidate
pair is verified exactly in the first block that produces it, so no pair is verified twice.

A grid index prunes range join comparisons, but replicates each vector to many cells in every block,
so it is only used for very large labels. Other labels are simply split into slices, and each pair of
slices is joined once for all blocks.
"""

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugecast.llm.blocks import (
    flatten,
    lengths_to_offsets,
    segment_positions,
    to_binary_array,
)
from gaugecast.llm.components import connected_components, find_local_roots
from gaugecast.llm.hot_keys import skew_join_totals
from gaugecast.session import repartition_for_parallelism
from gaugecast.sources.storage import materialize_parquet

BLOCK_DIMENSIONS = 8
# Rotated coordinates are quantized to multiples of 1 / QUANTIZATION_SCALE. This makes distances exact
# even in single precision, so all tasks agree on which block produces a pair first.
QUANTIZATION_SCALE = 1024
POINTS_PER_CELL = 16_384
# Only build a grid for labels that would fill more than this many cells.
MIN_GRID_CELLS = 64
POINT_BATCH_SIZE = 1024
MAX_BATCH_ELEMENTS = 2**20

_ALL_BLOCKS = -1
CELL_ASSIGNMENT_SCHEMA = (
    "rotated binary, cells array<struct<block: long, cell: long, is_home: boolean>>"
)


def _block_distance_bound(threshold: float, n_blocks: int) -> int:
    """Return the per-block squared distance bound, padded for the worst-case quantization error."""
    return (
        int(
            (
                QUANTIZATION_SCALE * np.sqrt(2 - 2 * threshold)
                + np.sqrt(n_blocks * BLOCK_DIMENSIONS)
            )
            ** 2
            / n_blocks
        )
        + 1
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length embeddings to a float64 matrix, scaling each by a power of two so squaring cannot overflow."""
    embeddings = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _random_rotation_matrix(dimensions: int) -> np.ndarray:
    """Return a seeded random rotation whose output dimension is padded to a multiple of `BLOCK_DIMENSIONS`."""
    padded_dimensions = dimensions + -dimensions % BLOCK_DIMENSIONS
    q, r = np.linalg.qr(
        np.random.default_rng(dimensions).standard_normal(
            (padded_dimensions, dimensions)
        )
    )
    return (q * np.sign(np.diag(r))).T


def _find_cells_in_range(
    coordinates: np.ndarray, n_bits: int, stddev: float, max_sq_dist: int
) -> np.ndarray:
    """Return (point, cell, is_home) rows for each point's home cell and the higher-numbered cells within `max_sq_dist`.

    The grid has 2 ** `n_bits` cells, equally likely for random directions. When two nearby points are
    in different cells, the one in the lower-numbered cell is replicated to the other's cell.
    """
    point = np.arange(len(coordinates))
    home_cell, cell, sq_dist = (
        np.zeros_like(point),
        np.zeros_like(point),
        np.zeros(len(point)),
    )
    for axis in range(min(n_bits, BLOCK_DIMENSIONS)):
        n_bins = 2 ** len(range(axis, n_bits, BLOCK_DIMENSIONS))
        splits = (
            np.floor(
                [NormalDist(0, stddev).inv_cdf(k / n_bins) for k in range(1, n_bins)]
            )
            + 0.5
        )
        bin_edges = np.concatenate([[-np.inf], splits, [np.inf]])
        value, radius = coordinates[point, axis], np.sqrt(
            np.maximum(max_sq_dist - sq_dist, 0)
        )
        first_bin = np.searchsorted(splits, value - radius)
        n_in_range = np.searchsorted(splits, value + radius) - first_bin + 1
        point, cell, sq_dist, value, first_bin = (
            np.repeat(arr, n_in_range)
            for arr in (point, cell, sq_dist, value, first_bin)
        )
        bin_index = first_bin + segment_positions(n_in_range)
        sq_dist += (
            value - np.clip(value, bin_edges[bin_index], bin_edges[bin_index + 1])
        ) ** 2
        cell, home_cell = (
            cell * n_bins + bin_index,
            home_cell * n_bins + np.searchsorted(splits, coordinates[:, axis]),
        )
    return np.column_stack([point, cell, cell == home_cell[point]])[
        cell >= home_cell[point]
    ]


def _assign_cells(
    points: pa.RecordBatch, rotation: np.ndarray, n_bits: int, threshold: float
) -> pa.RecordBatch:
    """Append rotated coordinates and per-block cell assignments to `points`, which must all have the same dimension."""
    vectors = _to_scaled_matrix(points["embedding"])
    rotated = np.rint(
        QUANTIZATION_SCALE
        * (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        @ rotation
    ).astype(np.int16)
    width = rotated.shape[1]
    blocks = np.split(rotated, width // BLOCK_DIMENSIONS, axis=1)
    max_sq_dist = _block_distance_bound(threshold, len(blocks))
    block_ids = range(len(blocks)) if n_bits else [_ALL_BLOCKS]
    cells_per_block = [
        _find_cells_in_range(
            blocks[block_id], n_bits, QUANTIZATION_SCALE / width**0.5, max_sq_dist
        )
        for block_id in block_ids
    ]
    assignments = np.column_stack(
        [
            np.concatenate(cells_per_block),
            np.repeat(block_ids, [len(rows) for rows in cells_per_block]),
        ]
    )
    point, cell, is_home, block = assignments[np.argsort(assignments[:, 0])].T
    cells = pa.StructArray.from_arrays(
        [block, cell, is_home > 0], ["block", "cell", "is_home"]
    )
    with_coordinates = points.append_column(
        "rotated", to_binary_array(rotated.ravel(), width * np.arange(len(points) + 1))
    )
    return with_coordinates.append_column(
        "cells", pa.ListArray.from_arrays(lengths_to_offsets(np.bincount(point)), cells)
    )


def _range_join(
    coordinates: np.ndarray, left: np.ndarray, right: np.ndarray, max_sq_dist: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (`left`, `right`) point pairs within `max_sq_dist`, using a sweep along the last axis.

    In a self-join, where both sides are the same array object, each pair is yielded once.
    """
    is_self_join = left is right
    sweep_keys = coordinates[:, -1]
    radius = np.ceil(np.sqrt(max_sq_dist))
    left, right = (
        side[np.argsort(sweep_keys[side], kind="stable")] for side in (left, right)
    )
    half_sq_norms = (coordinates**2).sum(axis=1) / 2
    batch_size = MAX_BATCH_ELEMENTS // (len(right) + 1) + 1
    right_coords = coordinates[right]
    right_half_sq_norms = half_sq_norms[right]
    right_keys = sweep_keys[right]
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        low, high = np.searchsorted(
            right_keys,
            [sweep_keys[batch[0]] - radius, sweep_keys[batch[-1]] + radius + 1],
        )
        low = start if is_self_join else low
        in_range = (
            coordinates[batch] @ right_coords[low:high].T
            - right_half_sq_norms[low:high]
            >= (half_sq_norms[batch] - max_sq_dist / 2)[:, None]
        )
        rows, columns = np.unravel_index(np.flatnonzero(in_range), in_range.shape)
        pair_filter = columns > rows if is_self_join else slice(None)
        yield batch[rows[pair_filter]], right[low + columns[pair_filter]]


def _generate_candidate_pairs(
    rotated: np.ndarray,
    target_block: int,
    left_slice: np.ndarray,
    right_slice: np.ndarray,
    max_sq_dist: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in range in `target_block` (any block for `_ALL_BLOCKS`), skipping those in range in an earlier block."""
    for block in (
        range(rotated.shape[1]) if target_block == _ALL_BLOCKS else [target_block]
    ):
        for left, right in _range_join(
            rotated[:, block], left_slice, right_slice, max_sq_dist
        ):
            for earlier_block in range(block):
                is_new = (
                    (rotated[left, earlier_block] - rotated[right, earlier_block]) ** 2
                ).sum(axis=1) > max_sq_dist
                left, right = left[is_new], right[is_new]
            yield left, right


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(left))
    batch_size = MAX_BATCH_ELEMENTS // vectors.shape[1] + 1
    for start in range(0, len(left), batch_size):
        a = vectors[left[start : start + batch_size]]
        b = vectors[right[start : start + batch_size]]
        cosines[start : start + batch_size] = np.vecdot(a, b) / np.sqrt(
            np.vecdot(a, a) * np.vecdot(b, b)
        )
    return cosines


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Range-join two slices of a cell, verify the candidate pairs, and return one row per matched point."""
    block, left_slice_id, right_slice_id = (
        tile[name][0].as_py() for name in ("block", "one", "other")
    )
    slices = {
        slice_id: np.flatnonzero(tile["slice"].to_numpy() == slice_id)
        for slice_id in (left_slice_id, right_slice_id)
    }
    rotated = (
        flatten(tile["rotated"], np.int16)[0]
        .astype(np.float32)
        .reshape(len(tile), -1, BLOCK_DIMENSIONS)
    )
    vectors = _to_scaled_matrix(tile["embedding"])
    copies = tile["copies"].to_numpy()
    max_sq_dist = _block_distance_bound(threshold, rotated.shape[1])
    indices = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    roots = indices
    for left, right in _generate_candidate_pairs(
        rotated, block, slices[left_slice_id], slices[right_slice_id], max_sq_dist
    ):
        is_match = _cosine_similarities(vectors, left, right) >= threshold
        if is_match.any():
            left, right = left[is_match], right[is_match]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = find_local_roots(indices, roots[left], roots[right])[roots]
    first_ids = tile["first_id"].to_numpy()
    columns = {
        "point": tile["point"],
        "first_id": first_ids,
        "root": find_local_roots(first_ids, indices, roots),
    }
    return pa.table(columns | {"n_links": n_links}).filter(n_links > 0)


def _vector_fingerprint() -> Column:
    """Return a 128-bit hash of a row's label and vector, or null if the row is not valid for matching."""
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )
    return F.when(
        is_valid,
        F.unhex(
            F.substring(F.sha2(F.to_json(F.struct("label", "embedding")), 256), 1, 32)
        ),
    )


def _build_grid_index(rows: DataFrame, threshold: float, cell_points: int) -> DataFrame:
    """Deduplicate each label's vectors and assign them to grid cells. Resolution scales with label size; small labels get one cell."""
    space_keys = ["label", "dimensions"]
    points = materialize_parquet(
        rows.where(F.col("point").isNotNull())
        .groupBy("point", "label", F.size("embedding").alias("dimensions"))
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    n_cells = F.count("*") / cell_points
    n_bits = (
        F.when(n_cells > MIN_GRID_CELLS, F.ceil(F.log2(n_cells)))
        .otherwise(0)
        .alias("n_bits")
    )
    space_stats = materialize_parquet(
        points.groupBy(*space_keys).agg(F.count("*").alias("n_in_space"), n_bits)
    )
    points_with_bits = skew_join_totals(
        points, space_stats, space_keys, "n_in_space"
    ).drop("n_in_space")

    def assign_partition_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grids = np.column_stack([batch["dimensions"], batch["n_bits"]])
            for grid in np.unique(grids, axis=0).tolist():
                grid_points = batch.filter((grids == grid).all(axis=1))
                rotation = _random_rotation_matrix(grid[0])
                for start in range(0, len(grid_points), POINT_BATCH_SIZE):
                    yield _assign_cells(
                        grid_points[start : start + POINT_BATCH_SIZE],
                        rotation,
                        grid[1],
                        threshold,
                    )

    return materialize_parquet(
        points_with_bits.mapInArrow(
            assign_partition_cells,
            StructType(
                [*points_with_bits.schema, *StructType.fromDDL(CELL_ASSIGNMENT_SCHEMA)]
            ),
        )
    )


def _find_edges_by_tile(
    points: DataFrame, threshold: float, cell_points: int
) -> DataFrame:
    """Split each cell's home and replicated points into slices, and join each home slice with every slice of the cell."""
    cell_keys = ["label", "dimensions", "block", "cell"]
    is_home = F.col("is_home")
    slice_id = F.col("slice")
    assignments = points.select("*", F.inline("cells"))
    n_home_slices = F.col("n_home")
    n_replica_slices = F.col("n_visiting")
    cell_sizes = assignments.groupBy(*cell_keys).agg(
        F.count("*").alias("n_points"),
        F.ceil(F.count_if(is_home) / (2 * cell_points)).alias("n_home"),
        F.ceil(F.count_if(~is_home) / (2 * cell_points)).alias("n_visiting"),
    )
    point_hash = F.xxhash64("point")
    partner_slices = F.sequence(
        F.lit(0),
        F.when(is_home, n_home_slices + n_replica_slices).otherwise(n_home_slices) - 1,
    )
    tile_keys = [*cell_keys, "one", "other"]
    tile_points = (
        skew_join_totals(
            assignments,
            materialize_parquet(
                cell_sizes.where((n_home_slices > 0) & (F.col("n_points") > 1))
            ),
            cell_keys,
            "n_points",
        )
        .withColumn(
            "slice",
            F.when(is_home, F.pmod(point_hash, n_home_slices)).otherwise(
                n_home_slices + F.pmod(point_hash, n_replica_slices)
            ),
        )
        .withColumn("partner", F.explode(partner_slices))
        .withColumns(
            {
                "one": F.least(slice_id, "partner"),
                "other": F.greatest(slice_id, "partner"),
            }
        )
        .select(
            *tile_keys, "slice", "point", "first_id", "copies", "rotated", "embedding"
        )
    )

    def join_tile(rows: pa.Table) -> pa.Table:
        return _join_tile(rows, threshold)

    by_tile = repartition_for_parallelism(
        tile_points, *tile_keys, tasks_per_core=2
    ).groupBy(*tile_keys)
    return materialize_parquet(
        by_tile.applyInArrow(
            join_tile, "point binary, first_id long, root long, n_links long"
        )
    )


def mark_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, cell_points: int = POINTS_PER_CELL
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of `embeddings` (`vec_id`, `embedding`, `label`).

    Two rows match if they have the same label and dimension and a double-precision cosine similarity
    of at least `threshold`; identical vectors always match. `n_links` is a row's number of matches,
    `component_id` is the smallest `vec_id` in its connected component, and that id is marked `kept`.

    A row matches nothing and is kept if its id, label or vector is null, or if the vector is empty,
    all zeros or contains a null or non-finite value. Rows with the same `vec_id` count as separate
    vectors in one component. Other columns are ignored. `cell_points` only bounds per-task memory.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    rows = materialize_parquet(rows.withColumn("point", _vector_fingerprint()))
    points = _build_grid_index(rows, threshold, cell_points)
    matches = _find_edges_by_tile(points, threshold, cell_points)

    match_counts = matches.groupBy("point").agg(F.sum("n_links").alias("n_others"))
    n_links = F.col("copies") - 1 + F.coalesce("n_others", F.lit(0))
    point_stats = points.join(match_counts, "point", "left").select(
        "point", "first_id", "copies", n_links.alias("n_links")
    )
    valid_rows = skew_join_totals(
        rows, materialize_parquet(point_stats), ["point"], "copies"
    ).select("vec_id", "first_id", "n_links")
    invalid_rows = rows.where(F.col("point").isNull()).select("vec_id")
    rows_with_counts = materialize_parquet(
        valid_rows.unionByName(invalid_rows, allowMissingColumns=True)
    )
    components = connected_components(
        rows_with_counts.select("vec_id", "first_id").union(
            matches.select("first_id", "root")
        )
    )
    return rows_with_counts.join(
        components, F.col("vec_id") == F.col("node"), "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("node").isNull().alias("kept"),
    )
