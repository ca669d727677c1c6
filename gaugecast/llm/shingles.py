"""Build a corpus's document-by-n-gram incidence matrix, pruned to the entries that can produce a match.

The matrix is partitioned into row blocks (documents) and column blocks (n-gram hash ranges), and
shuffled as one packed tile per pair of blocks. Tiles are grouped by column to compute each n-gram's
document frequency, then regrouped by row after dropping n-grams that occur in only one document.

N-grams are compared by 52-bit hashes. A collision affects the overlap of two documents only if both
n-grams occur in that pair. For m n-grams across the pair, the probability is below m^2 / 2^53: one in
nine billion for m = 1,000. Even then the overlap is off by one, which matters only at the threshold.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.blocks import (
    MAX_BLOCK_ROWS,
    flatten,
    select_id_and_text,
    sort_partitions_by_hash,
    lengths_to_offsets,
    segment_positions,
    find_run_bounds,
    iter_text_blocks,
    to_binary_array,
)
from gaugecast.session import estimate_partitions_for_bytes
from gaugecast.sources.storage import materialize_parquet

# Each entry is a uint64: the n-gram hash in the high bits, the row index within the block in the low bits.
ROW_BITS = MAX_BLOCK_ROWS.bit_length()
ROW_MASK = 2**ROW_BITS - 1
TEXT_BYTES_PER_COLUMN_BLOCK = 6 * 2**20

TILES_SCHEMA = "row_block long, column_block long, entries binary, counts binary, doc_ids array<long>, sizes binary"
INCIDENCE_SCHEMA = "doc_id long, size long, row_key binary, shared binary, head array<long>, n_leading long"


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word in 8-byte chunks after lowercasing A-Z."""
    uint64_view = np.ndarray(
        len(data), "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )

    def hash_chunks(chunk_starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        n_remaining = n_remaining.astype(np.uint64)
        return _splitmix64(
            (uint64_view[chunk_starts] << 64 - 8 * np.minimum(n_remaining, 8))
            ^ _splitmix64(n_remaining)
        )

    hashes = hash_chunks(starts, lengths)
    n_extra_chunks = (lengths - 1) // 8
    long_words = np.flatnonzero(n_extra_chunks)
    word_idx = np.repeat(long_words, n_extra_chunks[long_words])
    chunk_offsets = 8 + 8 * segment_positions(n_extra_chunks[long_words])
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes


def build_shingle_entries(texts: pa.Array, n_words: int) -> np.ndarray:
    """Return the sorted, deduplicated entries for a block of texts. A text under `n_words` words is one n-gram."""
    data, offsets = flatten(texts)
    starts, ends = find_run_bounds(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_offsets = np.searchsorted(starts, offsets)
    padded_hashes = np.insert(
        _hash_words(data, starts, ends - starts),
        np.repeat(word_offsets[1:], n_words),
        0,
    )
    rolling_hashes = np.zeros(len(padded_hashes) - n_words, np.uint64)
    for shift in range(n_words):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )

    word_counts = np.diff(word_offsets)
    n_gram_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
    row_idx = np.repeat(np.arange(len(texts)), n_gram_counts)
    hashes = _splitmix64(
        rolling_hashes[
            word_offsets[row_idx] + n_words * row_idx + segment_positions(n_gram_counts)
        ]
    )
    entries = np.sort(hashes << ROW_BITS | row_idx.astype(np.uint64))
    return entries[find_run_offsets(entries)[:-1]]


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def _get_row_indices(entries: np.ndarray) -> np.ndarray:
    return (entries & ROW_MASK).astype(np.int64)


def _build_tiles(
    block: pa.RecordBatch, row_block: int, n_words: int, n_column_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's tiles, which list each n-gram once with its count, followed by the block's metadata record.

    The metadata record holds the document IDs and sizes, and the remaining entries of repeated n-grams.
    It has its own negative column block. This avoids skew: even an n-gram that occurs in every document
    sends only one entry per row block to its column.
    """
    entries = build_shingle_entries(block["text"], n_words)
    offsets = find_run_offsets(entries >> ROW_BITS)
    first_entries = entries[offsets[:-1]]
    column_blocks = ((first_entries >> 32) * n_column_blocks >> 32).astype(np.int64)
    tile_offsets = find_run_offsets(column_blocks)
    yield pa.record_batch(
        {
            "row_block": np.full(len(tile_offsets) - 1, row_block),
            "column_block": column_blocks[tile_offsets[:-1]],
            "entries": to_binary_array(first_entries, tile_offsets),
            "counts": to_binary_array(
                np.minimum(np.diff(offsets), 255).astype(np.uint8), tile_offsets
            ),
            "doc_ids": pa.nulls(len(tile_offsets) - 1, pa.list_(pa.int64())),
            "sizes": pa.nulls(len(tile_offsets) - 1, pa.binary()),
        }
    )
    yield pa.record_batch(
        {
            "row_block": [row_block],
            "column_block": [-1 - row_block],
            "entries": [np.delete(entries, offsets[:-1]).tobytes()],
            "counts": [b""],
            "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
            "sizes": [
                np.bincount(_get_row_indices(entries), minlength=len(block)).tobytes()
            ],
        }
    )


def _keep_shared_columns(tiles: pa.Table) -> pa.Table:
    """Drop single-document n-grams from a column block and replace `counts` with log-scaled corpus-wide counts."""
    if tiles["column_block"][0].as_py() < 0:
        return tiles
    entries, offsets = flatten(tiles["entries"], np.uint64)
    order = np.argsort(entries)
    column_offsets = find_run_offsets(entries[order] >> ROW_BITS)
    doc_freqs = np.empty(len(entries), np.int64)
    doc_freqs[order] = np.repeat(
        np.diff(lengths_to_offsets(flatten(tiles["counts"])[0][order])[column_offsets]),
        np.diff(column_offsets),
    )
    shared_idx = np.flatnonzero(doc_freqs > 1)
    tile_offsets = np.searchsorted(shared_idx, offsets)
    log_freqs = (4 * np.log2(doc_freqs[shared_idx])).astype(np.uint8)
    pruned = {
        "entries": to_binary_array(entries[shared_idx], tile_offsets),
        "counts": to_binary_array(log_freqs, tile_offsets),
    }
    return pa.table(
        {name: pruned.get(name, tiles[name]) for name in tiles.column_names}
    ).filter(np.diff(tile_offsets) > 0)


def _min_overlap(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)


def _rebuild_rows(tiles: pa.Table, threshold: Fraction) -> pa.Table:
    tiles = tiles.sort_by("column_block")
    doc_ids = tiles["doc_ids"][0].values
    sizes = flatten(tiles["sizes"][:1], np.int64)[0]
    extra_entries = flatten(tiles["entries"][:1], np.uint64)[0]
    first_entries = flatten(tiles["entries"][1:], np.uint64)[0]
    log_freqs = flatten(tiles["counts"])[0]
    log_freqs = np.concatenate(
        [log_freqs, log_freqs[np.searchsorted(first_entries, extra_entries) - 1]]
    )
    entries = np.concatenate([first_entries, extra_entries])
    row_idx = _get_row_indices(entries)

    n_shared = np.bincount(row_idx, minlength=len(sizes))
    min_overlap = _min_overlap(threshold, sizes)
    is_candidate = (
        n_shared >= np.maximum(min_overlap, 1)
    ) & doc_ids.is_valid().to_numpy(False)
    entry_idx = np.flatnonzero(is_candidate[row_idx])
    n_grams = (
        entries[
            entry_idx[
                np.lexsort(
                    (entries[entry_idx], log_freqs[entry_idx], row_idx[entry_idx])
                )
            ]
        ]
        >> ROW_BITS
    ).astype(np.int64)
    offsets = lengths_to_offsets(n_shared * is_candidate)
    prefix_lengths = (n_shared - min_overlap + 1) * is_candidate
    n_leading = n_shared - _min_overlap(2 * threshold / (1 + threshold), sizes) + 1

    row_keys = np.full(len(sizes), None)
    for row in np.flatnonzero(is_candidate):
        key_header = (
            f"{sizes[row]} {'' if n_leading[row] > 0 else doc_ids[row]} ".encode()
        )
        row_keys[row] = blake2b(
            key_header + n_grams[offsets[row] : offsets[row + 1]].tobytes(),
            digest_size=16,
        ).digest()
    prefixes = n_grams[
        np.repeat(offsets[:-1], prefix_lengths) + segment_positions(prefix_lengths)
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "row_key": pa.array(row_keys, pa.binary()),
            "shared": to_binary_array(n_grams, offsets),
            "head": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths), prefixes
            ),
            "n_leading": n_leading,
        }
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a write's shuffle files on completion instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key, "false")
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def build_incidence_rows(
    docs_df: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Materialize one row per document, with its `doc_id` and the `size` of its n-gram set.

    A match requires an overlap of at least `threshold` times the size. A document that shares less than
    that with all other documents combined has a null `row_key` and no entries. For the rest:

    - `shared` packs the n-grams that also occur in another document, rarest first.
    - `head` is the prefix of `shared` that any such overlap must intersect (prefix filtering).
    - `n_leading` is the prefix length when the other document is at least as large, which requires more overlap.
    - `row_key` is equal for rows that match each other and are interchangeable when compared with any
      other row, because they have the same size and the same shared n-grams.
    """
    texts_df = select_id_and_text(docs_df)
    (n_bytes,) = texts_df.agg(F.sum(F.octet_length("text"))).first()
    n_partitions = estimate_partitions_for_bytes(docs_df.sparkSession, n_bytes or 0)
    n_column_blocks = max(
        (n_bytes or 0) // TEXT_BYTES_PER_COLUMN_BLOCK, 4 * n_partitions
    )

    def build_partition_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_block, block in enumerate(
            iter_text_blocks(batches), TaskContext.get().partitionId() << 32
        ):
            yield from _build_tiles(block, row_block, n_words, n_column_blocks)

    def rebuild_rows(tiles: pa.Table) -> pa.Table:
        return _rebuild_rows(tiles, threshold)

    tiles_df = (
        sort_partitions_by_hash(texts_df)
        .mapInArrow(build_partition_tiles, TILES_SCHEMA)
        .repartition(n_partitions, "column_block")
    )
    shared_df = (
        tiles_df.groupBy("column_block")
        .applyInArrow(_keep_shared_columns, TILES_SCHEMA)
        .repartition(n_partitions, "row_block")
    )
    with _shuffle_cleanup(docs_df.sparkSession):
        return materialize_parquet(
            shared_df.groupBy("row_block").applyInArrow(rebuild_rows, INCIDENCE_SCHEMA)
        )
