"""Byte-level BPE tokenization that applies merges to a corpus's distinct words instead of to each document.

Spark computes word counts over the whole corpus. Frequent words, up to a size limit, are encoded
once and broadcast. Each task encodes the remaining words in its own documents with the same algorithm.
"""

import base64
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugecast.llm.blocks import (
    ArrayFunction,
    WordCache,
    iter_block_slices,
    apply_blockwise_udf,
    flatten,
    to_binary_array,
)
from gaugecast.llm.tokenizing import TOKEN_DTYPE, encode_by_words, split_words
from gaugecast.session import repartition_for_parallelism
from gaugecast.sources.storage import materialize_parquet

# Pre-tokenization pattern for byte-level vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_BROADCAST_WORD_BYTES = 4 * 2**20
MERGE_BATCH_BYTES = 2**17

Ranks = dict[bytes, int]
_NO_TOKEN = -1


def read_ranks(path: str) -> Ranks:
    """Read a rank file in which each line holds a base64-encoded token and its rank, which is also its token id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not byte-level: it lacks a token for some single byte."
        )
    return ranks


def _get_char_class_ranges(name: str) -> str:
    """Return regex ranges for the characters that tiktoken assigns to the character class `name`.

    This relies on tiktoken's encoder skipping characters that do not match its pattern.
    """
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_encoder = tiktoken.Encoding(
        name, pat_str=f"{name}+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    code_points = np.frombuffer(
        bytes(class_encoder.encode_ordinary(all_chars)).decode().encode("utf-32-le"),
        "<u4",
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@cache
def split_pattern() -> re.Pattern:
    """Compile SPLIT_PATTERN with its character classes expanded to match tiktoken's definitions.

    The letter and number classes depend on the Unicode version, which varies between libraries.
    """
    letters, numbers, spaces = map(_get_char_class_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


def apply_bpe_merges(pieces: Iterable[bytes], ranks: Ranks) -> tuple[array, array]:
    """Return the concatenated token ids of all pieces and the starting byte offset of each token.

    An inverted index maps each merge rank to the positions of the matching adjacent pairs across all
    pieces. Merges are applied in ascending rank order, left to right, and each merge indexes only the
    two pairs it creates. A piece that is already in the vocabulary is emitted as a single token.
    All working state is held in typed arrays, which use about 30 bytes per input byte.
    """
    buffer = bytearray()
    piece_offsets = array("i", [0])
    for piece in pieces:
        buffer += piece
        piece_offsets.append(len(buffer))
    data = bytes(buffer)
    token_end = array("i", range(1, len(data) + 1))
    prev_start = array("i", range(-1, len(data)))
    is_boundary = bytearray(len(data)) + b"\1"
    pair_rank = array("i", [_NO_TOKEN]) * len(data)
    positions_by_rank: dict[int, array] = {}
    rank_heap: list[int] = []

    def index_pair(left: int) -> None:
        right = token_end[left]
        rank = pair_rank[left] = (
            _NO_TOKEN
            if is_boundary[right]
            else ranks.get(data[left : token_end[right]], _NO_TOKEN)
        )
        if rank in positions_by_rank:
            positions_by_rank[rank].append(left)
        elif rank != _NO_TOKEN:
            positions_by_rank[rank] = array("i", [left])
            heapq.heappush(rank_heap, rank)

    for start, stop in pairwise(piece_offsets):
        is_boundary[start] = True
        if data[start:stop] in ranks:
            token_end[start] = stop
        else:
            for position in range(start, stop - 1):
                index_pair(position)

    while rank_heap:
        rank = rank_heap[0]
        positions = positions_by_rank[rank]
        if len(positions) > 1:
            np.frombuffer(positions, np.intc)[::-1].sort(kind="stable")
        # A merge can create a lower-ranked pair, which must be merged first.
        while positions and rank_heap[0] == rank:
            left = positions.pop()
            if pair_rank[left] == rank:
                right = token_end[left]
                token_end[left], prev_start[token_end[right]], pair_rank[right] = (
                    token_end[right],
                    left,
                    _NO_TOKEN,
                )
                index_pair(left)
                if not is_boundary[left]:
                    index_pair(prev_start[left])
        if rank_heap[0] == rank:
            del positions_by_rank[heapq.heappop(rank_heap)]

    starts, position = array("i"), 0
    while position < len(data):
        starts.append(position)
        position = token_end[position]
    return (
        array("i", (ranks[data[start : token_end[start]]] for start in starts)),
        starts,
    )


def make_word_encoder(ranks: Ranks, pattern: re.Pattern) -> ArrayFunction:
    """Return a function that encodes each word as a binary value containing its token ids."""

    def encode(words: pa.Array) -> pa.Array:
        decoded_words = (
            word.decode(errors="surrogateescape") for word in words.to_numpy(False)
        )
        pieces = (
            match[0].encode(errors="surrogateescape")
            for word in decoded_words
            for match in pattern.finditer(word)
        )
        ids, starts = apply_bpe_merges(pieces, ranks)
        return to_binary_array(
            np.array(ids, TOKEN_DTYPE), np.searchsorted(starts, flatten(words)[1])
        )

    def encode_in_batches(words: pa.Array) -> pa.Array:
        chunks = [
            encode(words[rows])
            for rows in iter_block_slices(
                words, MERGE_BATCH_BYTES, max_rows=MERGE_BATCH_BYTES
            )
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return encode_in_batches


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            split_words(batch["text"][rows])[0].value_counts()
            for rows in iter_block_slices(batch["text"])
        ]
        by_word = pa.Table.from_struct_array(pa.chunked_array(counts)).group_by(
            "values", use_threads=False
        )
        yield from by_word.aggregate([("counts", "sum")]).rename_columns(
            ["word", "count"]
        ).to_batches()


def get_frequent_words(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return the most frequent words that occur more than once, up to a total size of `max_bytes`."""
    counts_df = (
        docs.select("text")
        .mapInArrow(_count_words, "word binary, count long")
        .groupBy("word")
        .sum("count")
    )
    total_count = F.col("sum(count)")
    repeated_df = materialize_parquet(
        counts_df.where(total_count > 1).select(
            "word", F.floor(8 * F.log2(total_count)).alias("level")
        )
    )
    # Safe to collect: there are at most 8 * 63 log-frequency levels.
    level_sizes = sorted(
        repeated_df.groupBy("level").agg(F.sum(F.length("word"))).collect(),
        reverse=True,
    )
    cumulative_bytes = accumulate(n_bytes for _, n_bytes in level_sizes)
    selected_levels = [
        level
        for (level, _), total_bytes in zip(level_sizes, cumulative_bytes)
        if total_bytes <= max_bytes
    ]
    return repeated_df.where(F.col("level").isin(selected_levels)).select("word")


def _broadcast_decoder(sc: SparkContext, ranks: Ranks) -> ArrayFunction:
    """Broadcast the vocabulary and return an executor-side function that decodes token id arrays to bytes."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    vocab_broadcast = sc.broadcast(
        pa.array([id_to_token.get(rank) for rank in range(unknown_id + 1)], pa.binary())
    )

    def decode(id_arrays: pa.Array) -> pa.Array:
        offsets = id_arrays.offsets.to_numpy()
        ids = (
            id_arrays.values[offsets[0] : offsets[-1]].fill_null(unknown_id).to_numpy()
        )
        tokens = vocab_broadcast.value.take(np.minimum(ids.view(np.uint32), unknown_id))
        data, token_offsets = flatten(tokens)
        cumulative_invalid = np.searchsorted(
            np.flatnonzero(tokens.is_null()), offsets - offsets[0]
        )
        decoded = to_binary_array(data, token_offsets[offsets - offsets[0]])
        return decoded.take(
            pa.array(np.arange(len(id_arrays)), mask=np.diff(cumulative_invalid) > 0)
        )

    return decode


def encode_texts(
    docs: DataFrame,
    ranks: Ranks,
    round_trip: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_WORD_BYTES,
) -> DataFrame:
    """Tokenize `text` without truncation into a `token_ids` array column, overwriting any existing one.

    No special tokens are added, and null or empty text yields an empty array. Only `text` is read,
    and the documents are not shuffled. Duplicate rows are kept and get identical token ids.

    `round_trip` also adds the `decoded` column of `decode_ids` in the same task, which needs half as
    many Python workers. `max_broadcast_bytes` limits the total size of the words that are encoded
    once and broadcast; it affects performance only, never the token ids. Texts may be of any length:
    the memory overhead documented in `apply_bpe_merges` matters only for a single very long word.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast((ranks, split_pattern()))
    decode = _broadcast_decoder(sc, ranks)
    word_token_ids = apply_blockwise_udf(
        F.col("word"), "binary", lambda: make_word_encoder(*tokenizer_broadcast.value)
    )
    word_table = (
        repartition_for_parallelism(
            get_frequent_words(docs, max_broadcast_bytes), "word"
        )
        .withColumn("ids", word_token_ids)
        .toArrow()
    )
    words_broadcast = sc.broadcast(
        [column.cast(pa.binary()).combine_chunks() for column in word_table.columns]
    )
    udf_schema = StructType.fromDDL(
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )

    def make_text_encoder() -> ArrayFunction:
        word_cache = WordCache(
            make_word_encoder(*tokenizer_broadcast.value),
            *words_broadcast.value,
            max_bytes=4 * 2**20,
        )

        def encode(texts: pa.Array) -> pa.Array:
            ids, offsets = encode_by_words(texts, word_cache)
            id_arrays = pa.ListArray.from_arrays(offsets, ids.view(np.int32))
            return pa.StructArray.from_arrays(
                [id_arrays, decode(id_arrays)] if round_trip else [id_arrays],
                udf_schema.names,
            )

        return encode

    nested_df = docs.drop(*udf_schema.names).select(
        F.struct("*"), apply_blockwise_udf(F.col("text"), udf_schema, make_text_encoder)
    )
    return nested_df.toDF("record", "added").select("record.*", "added.*")


def decode_ids(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode the `token_ids` array into a binary `decoded` column, overwriting any existing one.

    A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    decode = _broadcast_decoder(df.sparkSession.sparkContext, ranks)
    return df.withColumn(
        "decoded",
        apply_blockwise_udf(
            F.col("token_ids").cast("array<int>"), "binary", lambda: decode
        ),
    )
