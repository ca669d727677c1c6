"""Utilities for processing text as flat byte arrays in size-bounded blocks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

MAX_BLOCK_BYTES = 4 * 2**20
MAX_BLOCK_ROWS = 4000

ArrayFunction = Callable[[pa.Array], pa.Array]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` (as long) and `text` (null as empty) to avoid collisions with temporary columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def sort_partitions_by_hash(docs: DataFrame) -> DataFrame:
    """Sort each partition into a pseudo-random order that is stable across task retries, without a shuffle."""
    return docs.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten n string or binary values into one `dtype` array and its n + 1 boundary offsets."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of `data` between consecutive `offsets`."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize).cast(
        pa.int32()
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.typing.ArrayLike) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_bounds(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values in `mask`, splitting runs at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def iter_block_slices(
    values: pa.Array, max_bytes: int = MAX_BLOCK_BYTES, max_rows: int = MAX_BLOCK_ROWS
) -> Iterator[slice]:
    """Yield row slices of at most `max_rows` rows and `max_bytes` bytes. An oversized value gets its own slice."""
    if pa.types.is_list(values.type):
        offsets = (
            values.offsets.to_numpy().astype(np.int64)
            * values.type.value_type.byte_width
        )
    else:
        offsets = flatten(values)[1]
    start = 0
    while start < len(values):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into blocks bounded by the size of their `text` column."""
    return (
        batch[rows] for batch in batches for rows in iter_block_slices(batch["text"])
    )


def apply_blockwise_udf(
    column: Column,
    result_type: DataType | str,
    func_factory: Callable[[], ArrayFunction],
) -> Column:
    """Apply an Arrow UDF to `column` block by block. `func_factory` builds the function once per task."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for values in batches:
            func = func or func_factory()
            for rows in iter_block_slices(values):
                yield func(values[rows])

    # Marked non-deterministic only to stop the optimizer from duplicating the call wherever its result is used.
    return F.arrow_udf(compute, result_type).asNondeterministic()(column)


class WordCache:
    """Per-task cache that maps words to values and computes a value only on a cache miss.

    The cache can be preloaded with `words` and their `values`. When additional entries exceed
    `max_bytes`, the newer half of them is evicted. Frequent words tend to appear early, so they stay cached.
    """

    def __init__(
        self,
        compute: ArrayFunction,
        words: pa.Array | None = None,
        values: pa.Array | None = None,
        max_bytes: int = 16 * 2**20,
    ) -> None:
        self._compute = compute
        self._words = pa.array([], pa.binary()) if words is None else words
        self._values = compute(self._words) if values is None else values
        self._n_given = len(self._words)
        self._max_bytes = max_bytes + self._words.nbytes + self._values.nbytes

    def __call__(self, words: pa.Array) -> pa.Array:
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._values = pa.concat_arrays(
            [self._values, self._compute(self._words[n_cached:])]
        )
        result = self._values.take(dict_encoded.indices[n_cached:])
        while (
            self._words.nbytes + self._values.nbytes > self._max_bytes
            and len(self._words) > self._n_given
        ):
            n_retained = (self._n_given + len(self._words)) // 2
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )
        return result
