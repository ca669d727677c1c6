"""Detect benchmark contamination in training documents using a suffix array per corpus shard.

Each task splits its documents into shards, builds a suffix array for each shard, and queries it with
every suffix of every benchmark item. The corpus is never shuffled. The benchmark (`item_id`, `text`)
is broadcast in size-limited parts, and each part requires one scan of the corpus.

A word is a run of ASCII letters, digits and non-ASCII characters; only A-Z are lowercased. Positions
are zero-based word offsets. A text larger than the shard size gets its own shard, which needs about
15 bytes of memory per byte of text.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.blocks import (
    iter_block_slices,
    flatten,
    select_id_and_text,
    lengths_to_offsets,
    segment_positions,
    find_run_bounds,
    to_binary_array,
)
from gaugecast.llm.suffix_array import SuffixArray
from gaugecast.operators.ordering import with_running_totals
from gaugecast.sources.storage import materialize_parquet

SHARD_BYTES = 8 * 2**20
BENCHMARK_PART_BYTES = 8 * 2**20
_ITEM_OVERHEAD_BYTES = 16

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array(
    [byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)]
)


def _split(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Tokenize `texts` into a flat array of words, plus each text's start offset followed by the total word count."""
    data, offsets = flatten(texts)
    is_in_word = _IS_WORD_BYTE[data]
    starts, ends = find_run_bounds(is_in_word, offsets)
    return to_binary_array(
        _LOWERCASE_TABLE[data[is_in_word]], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.repeat(starts, ends - starts) + segment_positions(ends - starts)


class _BenchmarkSuffixes:
    """All suffixes of a set of benchmark items, stored as `starts` and `lengths` into the dictionary-encoded `words`."""

    def __init__(self, items: pa.Table) -> None:
        words, offsets = _split(items["text"])
        encoded = words.dictionary_encode()
        n_words = np.diff(offsets)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.words = np.insert(encoded.indices.to_numpy(), offsets[1:], -1)
        self.item = np.repeat(np.arange(len(n_words)), n_words)
        self.item_start = segment_positions(n_words)
        self.starts, self.lengths = (
            np.arange(len(words)) + self.item,
            n_words[self.item] - self.item_start,
        )


class _CorpusShard:
    """A shard of documents with its suffix array and the `longest` match length for each benchmark suffix."""

    def __init__(self, docs: pa.RecordBatch, suffixes: _BenchmarkSuffixes) -> None:
        words, offsets = _split(docs["text"])
        # Encode the benchmark vocabulary first so that its token ids are the same in every shard.
        encoded = pa.concat_arrays([suffixes.vocabulary, words]).dictionary_encode()
        sentinels = len(encoded.dictionary) + np.arange(len(docs))
        self.docs = docs
        self.n_words = np.diff(offsets)
        self.firsts = offsets[:-1] + np.arange(len(docs))
        self.index = SuffixArray(
            np.insert(
                encoded.indices.to_numpy()[len(suffixes.vocabulary) :],
                offsets[1:],
                sentinels,
            )
        )
        self.longest = self.index.longest_matches(
            suffixes.words, suffixes.starts, suffixes.lengths
        )

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, positions, "right") - 1


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more parts, each exceeding `max_bytes` by at most one item."""
    size = F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("size", size.cast("long"))
    )
    if (items.agg(F.sum("size")).first()[0] or 0) <= max_bytes:
        yield items.toArrow()
        return
    part = F.expr(f"(size_so_far - size) DIV {max_bytes}").alias("part")
    items = materialize_parquet(
        with_running_totals(items, ["item_id", "text"], ["size"]).select(
            "item_id", "text", part
        )
    )
    for (part_id,) in sorted(items.select("part").distinct().collect()):
        yield items.where(F.col("part") == part_id).toArrow()


_ReportFunction = Callable[
    [_BenchmarkSuffixes, Iterator[_CorpusShard]], Iterator[pa.RecordBatch]
]


def _search_corpus(
    docs: DataFrame,
    benchmark: DataFrame,
    part_bytes: int,
    report_fn: _ReportFunction,
    schema: str,
) -> list[DataFrame]:
    """Apply `report_fn` to each task's shards and return one materialized DataFrame per benchmark part."""
    shard_bytes, results = SHARD_BYTES, []

    def search_partition(
        items: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        suffixes = _BenchmarkSuffixes(items.value)
        blocks = (
            batch[rows]
            for batch in batches
            for rows in iter_block_slices(batch["text"], shard_bytes, len(batch))
        )
        return report_fn(
            suffixes,
            (_CorpusShard(block.sort_by("doc_id"), suffixes) for block in blocks),
        )

    for items in _split_benchmark(benchmark, part_bytes):
        broadcast_items = docs.sparkSession.sparkContext.broadcast(items)
        results.append(
            materialize_parquet(
                docs.mapInArrow(partial(search_partition, broadcast_items), schema)
            )
        )
        broadcast_items.destroy()
    return results


def _get_item_id_type(benchmark: DataFrame) -> str:
    return benchmark.select("item_id").dtypes[0][1]


def _report_longest_matches(
    suffixes: _BenchmarkSuffixes, shards: Iterator[_CorpusShard]
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix's first longest match per shard, unless an earlier shard in this task had a longer one."""
    best_lengths = np.ones(len(suffixes.starts), np.int64)
    for shard in shards:
        matched = np.flatnonzero(shard.longest >= best_lengths)
        best_lengths[matched] = shard.longest[matched]
        bounds = shard.index.occurrences(
            suffixes.words, suffixes.starts[matched], best_lengths[matched]
        )
        unique_bounds, inverse = np.unique(bounds.T, axis=0, return_inverse=True)
        positions = np.minimum.reduceat(
            np.append(shard.index.order, 0), unique_bounds.ravel()
        )[::2][inverse.ravel()]
        doc_indices = shard.doc_at(positions)
        yield pa.record_batch(
            {
                "item_id": suffixes.item_ids.take(suffixes.item[matched]),
                "item_start": suffixes.item_start[matched],
                "length": best_lengths[matched],
                "doc_id": shard.docs["doc_id"].take(doc_indices),
                "doc_start": positions - shard.firsts[doc_indices],
            }
        )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, part_bytes: int = BENCHMARK_PART_BYTES
) -> DataFrame:
    """Return the `length` of the longest corpus match starting at each (`item_id`, `item_start`).

    `doc_id` and `doc_start` locate the match. Ties resolve to the smallest values, with null ids last.
    Words that appear in no document produce no row. Items with the same id share their output rows.
    """
    schema = f"item_id {_get_item_id_type(benchmark)}, item_start long, length long, doc_id long, doc_start long"
    matches = reduce(
        DataFrame.union,
        _search_corpus(
            select_id_and_text(docs),
            benchmark,
            part_bytes,
            _report_longest_matches,
            schema,
        ),
    )
    sort_key = F.struct(
        (-F.col("length")).alias("negated"),
        F.isnull("doc_id"),
        "doc_id",
        "doc_start",
        "length",
    )
    best_matches = matches.groupBy("item_id", "item_start").agg(
        F.min(sort_key).alias("best")
    )
    return best_matches.select(
        "item_id", "item_start", "best.length", "best.doc_id", "best.doc_start"
    )


def _group_by_document(
    shard: _CorpusShard, doc_indices: np.ndarray, values: pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(shard.docs))).astype(
            np.int32
        ),
        values,
    )


def _compute_hit_spans(
    shard: _CorpusShard, positions: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge the matches at `positions`, which must be sorted, into maximal spans per document."""
    running_max_end = np.maximum.accumulate(positions + lengths)
    is_span_start = positions > np.append(-1, running_max_end)[:-1]
    starts = positions[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]
    doc_indices = shard.doc_at(starts)
    spans = pa.StructArray.from_arrays(
        [starts - shard.firsts[doc_indices], ends - shard.firsts[doc_indices]],
        ["start", "end"],
    )
    return _group_by_document(shard, doc_indices, spans)


def _report_overlaps(
    window: int, suffixes: _BenchmarkSuffixes, shards: Iterator[_CorpusShard]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's matched spans and item ids, deduplicating windows across items and within each document."""
    window_lengths = np.where(
        suffixes.item_start == 0, np.minimum(suffixes.lengths, window), window
    )
    for shard in shards:
        matched = np.flatnonzero(shard.longest >= window_lengths)
        bounds = shard.index.occurrences(
            suffixes.words, suffixes.starts[matched], window_lengths[matched]
        )
        window_items = np.unique(
            np.column_stack([*bounds, window_lengths[matched], suffixes.item[matched]]),
            axis=0,
        )
        windows, item_counts = np.unique(
            window_items[:, :3], axis=0, return_counts=True
        )
        (low, high, length), item_offsets = windows.T, lengths_to_offsets(item_counts)

        positions = shard.index.order[_concat_ranges(low, high)]
        sort_order = np.argsort(positions)
        positions = positions[sort_order]
        window_indices = np.repeat(np.arange(len(windows)), high - low)[sort_order]
        hit_docs, first_hits = np.unique(shard.doc_at(positions), return_index=True)
        windows_per_doc = map(np.unique, np.split(window_indices, first_hits))
        items_per_doc = [
            np.unique(
                window_items[
                    _concat_ranges(item_offsets[idx], item_offsets[idx + 1]), 3
                ]
            )
            for idx in windows_per_doc
        ]
        doc_indices = np.repeat(
            hit_docs, np.array([len(items) for items in items_per_doc[1:]], int)
        )
        yield pa.record_batch(
            {
                "doc_id": shard.docs["doc_id"],
                "text_hash": shard.docs["text_hash"],
                "n_words": shard.n_words,
                "spans": _compute_hit_spans(shard, positions, length[window_indices]),
                "item_ids": _group_by_document(
                    shard,
                    doc_indices,
                    suffixes.item_ids.take(np.concatenate(items_per_doc)),
                ),
            }
        )


def _merge_spans(spans: Column) -> Column:
    """Sort `spans` and merge those that are adjacent or overlapping.

    Starts and ends are sorted independently; a merged span closes at any end that is less than the next start.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts = F.filter(
            bounds.start,
            lambda start, k: F.coalesce(start > F.get(bounds.end, k - 1), F.lit(True)),
        )
        ends = F.filter(
            bounds.end,
            lambda end, k: F.coalesce(F.get(bounds.start, k + 1) > end, F.lit(True)),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(spans.start).alias("start"), F.sort_array(spans.end).alias("end")
    )
    return F.transform(F.array(bounds), merge_sorted_bounds)[0]


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Return each document's benchmark overlap: `doc_id`, `text_hash`, `n_words`, `spans`, `item_ids` and `n_hit`.

    A window is an n-gram of `window` words from an item, or the entire item if it is shorter. `spans`
    (`start`, `end`) are the word ranges covered by matching windows, `n_hit` is their total word count,
    and `item_ids` holds the sorted, distinct, non-null ids of the matching items.
    Null and empty texts have no words and match nothing. Rows are deduplicated on id and text;
    `text_hash` distinguishes texts with a duplicate or null id. Other columns are ignored.
    """
    schema = (
        "doc_id long, text_hash long, n_words long, spans array<struct<start: long, end: long>>, "
        f"item_ids array<{_get_item_id_type(benchmark)}>"
    )
    texts = select_id_and_text(docs).withColumn("text_hash", _text_hash(F.col("text")))
    part_results = _search_corpus(
        texts, benchmark, part_bytes, partial(_report_overlaps, window), schema
    )
    by_document = reduce(DataFrame.union, part_results).groupBy(
        "doc_id", "text_hash", "n_words"
    )
    overlaps = by_document.agg(
        _merge_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.sort_array(
            F.array_compact(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
        ).alias("item_ids"),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return overlaps.withColumn("n_hit", n_hit)


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, max_hit_share: float = 0.0
) -> DataFrame:
    """Return the unmodified rows of `docs` in which `find_benchmark_overlaps` matched at most `max_hit_share` of the words."""
    contaminated = (
        overlaps.where(F.col("n_hit") > max_hit_share * F.col("n_words"))
        .select("doc_id", "text_hash")
        .alias("hit")
    )
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("hit.doc_id"))
    same_text = _text_hash(F.col("docs.text")) == F.col("hit.text_hash")
    return docs.alias("docs").join(contaminated, same_id & same_text, "left_anti")
