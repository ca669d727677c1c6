"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each piece is placed as soon as it arrives, so token ids stream through a task without buffering.
A corpus large enough for one stream (packing task) per core is never shuffled. A smaller one is
still tokenized on all cores, and its token ids are then repartitioned into fewer streams.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.blocks import (
    iter_block_slices,
    flatten,
    select_id_and_text,
    sort_partitions_by_hash,
    lengths_to_offsets,
    segment_positions,
    iter_text_blocks,
    to_binary_array,
)
from gaugecast.llm.tokenizing import TOKEN_DTYPE, TextEncoder, broadcast_tokenizer
from gaugecast.session import estimate_input_bytes, repartition_for_parallelism

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"

# Every stream ends with a few partially filled sequences, so smaller partitions are combined into one stream.
MIN_STREAM_BYTES = 8 * 2**20
SEQUENCE_ID_STRIDE = 2**32


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class OpenBins:
    """Tracks up to `max_open` partially filled bins. Bit `f` of the bitset is set if a bin has `f` free slots."""

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity = capacity
        self._max_open = max_open
        self._bitset = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_started = 0

    def _take(self, free_slots: int) -> int:
        bin_id = self._bins_by_free[free_slots].pop()
        if not self._bins_by_free[free_slots]:
            self._bitset ^= 1 << free_slots
        self.n_open -= 1
        return bin_id

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting open bin, and return the bin id and the item's offset.

        If no bin has room, open a new one, closing the fullest bin if `max_open` would be exceeded.
        """
        if candidate_bits := self._bitset >> length:
            free_slots = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_slots)
        else:
            free_slots = self._capacity
            bin_id = self.n_started
            self.n_started += 1
        if remaining := free_slots - length:
            if self.n_open == self._max_open:
                self._take(_lowest_set_bit(self._bitset))
            self._bins_by_free[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self.n_open += 1
        return bin_id, self._capacity - free_slots


def _pack_partition(
    blocks: Iterator[pa.RecordBatch], capacity: int, open_bins: int
) -> Iterator[pa.RecordBatch]:
    """Split one partition's blocks of `doc_id` and `token_ids` into pieces, and assign each to a sequence."""
    bins = OpenBins(capacity, open_bins)
    base_sequence_id = TaskContext.get().partitionId() * SEQUENCE_ID_STRIDE
    for block in blocks:
        token_ids, doc_offsets = flatten(block["token_ids"], TOKEN_DTYPE)
        n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, capacity)
        row_indices = np.repeat(np.arange(len(block)), n_full + 1)
        piece_indices = segment_positions(n_full + 1)
        lengths = np.where(piece_indices == 0, remainder[row_indices] + 1, capacity)
        piece_offsets = lengths_to_offsets(lengths)

        packing_order = np.argsort(-lengths, kind="stable")
        placements = np.empty((len(lengths), 2), np.int64)
        placements[packing_order] = [
            bins.place(length) for length in lengths[packing_order].tolist()
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[row_indices],
                "length": lengths,
                "token_ids": to_binary_array(token_ids, piece_offsets),
                "sequence_id": base_sequence_id + placements[:, 0],
                "offset": placements[:, 1],
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    open_bins: int = 1024,
) -> DataFrame:
    """Tokenize `docs` and pack them into sequences of at most `capacity` tokens, returning one row per piece.

    `end_id` is appended to each document, so null or empty text is one token. Only documents longer than
    `capacity` are split: the first piece holds the remainder and the rest are full. Each row is packed
    as a separate document, even with a null or duplicate `doc_id`; other columns are ignored.

    `start` is the piece's token offset in its document, `token_ids` holds little-endian unsigned 32-bit
    integers, and `offset` is the piece's position in sequence `sequence_id`. Each stream keeps up to
    `open_bins` bins open. A block's pieces are packed longest first, with ties broken by `doc_id` and
    text, so the output is deterministic for the same partitions and core count.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TextEncoder(tokenizer, end_id)
        for block in iter_text_blocks(batches):
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "token_ids": to_binary_array(*encode(block["text"])),
                }
            )

    def tokenize_and_pack(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _pack_partition(tokenize(batches), capacity, open_bins)

    def pack_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_block_slices(batch["token_ids"])
        )
        return _pack_partition(blocks, capacity, open_bins)

    texts = select_id_and_text(docs)
    n_streams = min(max(estimate_input_bytes(docs) // MIN_STREAM_BYTES, 1), 2**31 - 1)
    if n_streams >= docs.sparkSession.sparkContext.defaultParallelism:
        return sort_partitions_by_hash(texts.coalesce(n_streams)).mapInArrow(
            tokenize_and_pack, PIECES_SCHEMA
        )
    tokenized = repartition_for_parallelism(texts).mapInArrow(
        tokenize, "doc_id long, token_ids binary"
    )
    repartitioned = tokenized.repartition(n_streams, "doc_id", "token_ids")
    return repartitioned.sortWithinPartitions(
        F.xxhash64("doc_id"), "doc_id", "token_ids"
    ).mapInArrow(pack_token_ids, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with `token_ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
