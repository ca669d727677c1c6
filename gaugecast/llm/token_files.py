"""Store a corpus as binary files of token ids in `doc_id` order, with random access to any token.

Each task writes one `.dac` file for a range of `doc_id`. A file is a sequence of segments of whole
documents: the magic bytes `DAC1`, the document count as a u32, one DOCUMENT_DTYPE record per
document, and their token ids encoded with `addressable_codes`. The Parquet table `segments` next to
the files indexes each segment's location and the number of ids that precede it.

Every task attempt writes to a unique file name, and `segments` references only the files of
attempts that Spark committed. Orphaned files from a lost executor are therefore never read.

Tasks open the files through PyArrow. On file systems that only Spark can access, such as `viewfs://`,
the segments are stored as rows of the Parquet table `contents` instead. A lookup still decodes only
the requested token, but it scans that table rather than reading a few bytes of a file.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.addressable_codes import DacReader, encode
from gaugecast.llm.blocks import (
    select_id_and_text,
    lengths_to_offsets,
    iter_text_blocks,
    to_binary_array,
)
from gaugecast.llm.tokenizing import TOKEN_DTYPE, TextEncoder, broadcast_tokenizer
from gaugecast.operators.ordering import with_running_totals
from gaugecast.session import get_shuffle_partitions
from gaugecast.sources.storage import (
    exists,
    to_absolute_uri,
    materialize_parquet,
    get_arrow_file_system,
)

MAGIC_BYTES = b"DAC1"
HEADER_DTYPE = np.dtype([("mark", "S4"), ("n_documents", "<u4")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

# Tokens per page. The page number is the join key that matches positions to segments.
PAGE_TOKENS = 2**20

SEGMENT_KEYS = ["file", "byte_offset"]
_SEGMENT_INDEX_SCHEMA = "file string, byte_offset long, n_tokens long"

# Check the row group size after every segment, so that a reader holds only a few segments in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def _serialize_segment(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> bytes:
    documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"], documents["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    documents["n_tokens"] = np.diff(offsets)
    return (
        np.array((MAGIC_BYTES, len(documents)), HEADER_DTYPE).tobytes()
        + documents.tobytes()
        + encode(token_ids)
    )


class SegmentReader:
    """Reads the segment at `byte_offset` of an open file; `codes[i]` is its i-th token id."""

    def __init__(self, file: pa.NativeFile, byte_offset: int) -> None:
        magic, n_documents = np.frombuffer(
            file.read_at(HEADER_DTYPE.itemsize, byte_offset), HEADER_DTYPE
        ).item()
        if magic != MAGIC_BYTES:
            raise ValueError(f"No token segment starts at byte {byte_offset}.")
        self._file = file
        self._table_offset = byte_offset + HEADER_DTYPE.itemsize
        self._table_bytes = n_documents * DOCUMENT_DTYPE.itemsize
        codes_offset = self._table_offset + self._table_bytes
        self.codes = DacReader(
            lambda offset, n_bytes: file.read_at(n_bytes, codes_offset + offset)
        )

    def documents(self) -> np.ndarray:
        """Return the segment's DOCUMENT_DTYPE records."""
        return np.frombuffer(
            self._file.read_at(self._table_bytes, self._table_offset), DOCUMENT_DTYPE
        )


def _is_executor_accessible(uri: str) -> bool:
    try:
        get_arrow_file_system(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _with_segment_content(segments_df: DataFrame, path: str) -> DataFrame:
    """Join each segment's `content` onto `segments_df` if the corpus at `path` is stored as a table."""
    spark = segments_df.sparkSession
    table_path = f"{path}/contents"
    return (
        spark.read.parquet(table_path).drop("n_tokens").join(segments_df, SEGMENT_KEYS)
        if exists(spark, table_path)
        else segments_df
    )


def _open_segments(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[SegmentReader, dict]]:
    """Yield a (segment reader, row) pair for each row produced by `_with_segment_content`."""
    for batch in batches:
        if "content" in batch.column_names:
            yield from (
                (SegmentReader(pa.BufferReader(row["content"]), 0), row)
                for row in batch.to_pylist()
            )
            continue
        fs, directory = get_arrow_file_system(uri)
        for row in batch.to_pylist():
            with fs.open_input_file(f"{directory}/{row['file']}") as file:
                yield SegmentReader(file, row["byte_offset"]), row


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize `docs` and write the token ids, each document followed by `end_id`, to the new directory `path`.

    Null or empty text is encoded as just `end_id`. Every row is written: rows with a null `doc_id` come
    last, and rows with the same `doc_id` are ordered by the first 32 characters of their text. Other columns
    are ignored. `path` may be on any file system Spark supports; if it exists, FileExistsError is raised.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(
            f"{path} exists; token files are only written to a new folder."
        )
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    uri = to_absolute_uri(spark, path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        encoder = None
        byte_offset = 0
        file_name = f"tokens-{context.partitionId():08d}-{context.taskAttemptId()}.dac"
        for block in iter_text_blocks(batches):
            encoder = encoder or TextEncoder(tokenizer, end_id)
            token_ids, offsets = encoder(block["text"])
            content = _serialize_segment(block["doc_id"], token_ids, offsets)
            yield pa.record_batch(
                [[file_name], [byte_offset], [len(token_ids)], [content]],
                [*SEGMENT_KEYS, "n_tokens", "content"],
            )
            byte_offset += len(content)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = encode_partition(batches)
        if (first_segment := next(segments, None)) is None:
            return
        fs, directory = get_arrow_file_system(uri)
        fs.create_dir(directory)
        with fs.open_output_stream(f"{directory}/{first_segment['file'][0]}") as file:
            for segment in chain([first_segment], segments):
                file.write(segment["content"][0].as_buffer())
                yield segment.drop_columns("content")

    doc_id_order = F.col("doc_id").asc_nulls_last()
    # Use the input partition id as the last range key, so that heavily duplicated rows do not skew one partition.
    texts_df = select_id_and_text(docs).withColumn("origin", F.spark_partition_id())
    partitioned_df = texts_df.repartitionByRange(
        doc_id_order, F.substring("text", 1, 32), "origin"
    ).drop("origin")
    partitioned_df = partitioned_df.sortWithinPartitions(doc_id_order, "text")
    if _is_executor_accessible(uri):
        index_df = materialize_parquet(
            partitioned_df.mapInArrow(write_partition, _SEGMENT_INDEX_SCHEMA)
        )
    else:
        contents_df = partitioned_df.mapInArrow(
            encode_partition, f"{_SEGMENT_INDEX_SCHEMA}, content binary"
        )
        contents_df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(
            f"{path}/contents", compression="none"
        )
        index_df = spark.read.schema(_SEGMENT_INDEX_SCHEMA).parquet(f"{path}/contents")
    segments_df = with_running_totals(index_df, SEGMENT_KEYS, ["n_tokens"])
    start = (F.col("n_tokens_so_far") - F.col("n_tokens")).alias("start")
    segments_df.select(*SEGMENT_KEYS, start, "n_tokens").write.parquet(
        f"{path}/segments"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every stored document as `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `token_ids`.

    `token_ids` holds little-endian unsigned 32-bit integers, including the end id.
    """
    uri = to_absolute_uri(spark, path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, row in _open_segments(uri, batches):
            documents = segment.documents()
            offsets = lengths_to_offsets(documents["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    ),
                    "start": row["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_binary_array(
                        segment.codes.decode().astype(TOKEN_DTYPE, copy=False), offsets
                    ),
                }
            )

    segments_df = spark.read.parquet(f"{path}/segments").repartition(
        get_shuffle_partitions(spark), "start"
    )
    return _with_segment_content(segments_df, path).mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def lookup_tokens(positions_df: DataFrame, path: str) -> DataFrame:
    """Return the `token_id` at each distinct `position` of the stored corpus, without decoding neighbouring tokens.

    Positions that are null or out of range are dropped.
    """
    spark = positions_df.sparkSession
    uri = to_absolute_uri(spark, path)

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, row in _open_segments(uri, batches):
            token_ids = [
                segment.codes[position - row["start"]] for position in row["positions"]
            ]
            yield pa.record_batch({"position": row["positions"], "token_id": token_ids})

    position = F.col("position")
    start = F.col("start")
    last = F.col("start") + F.col("n_tokens") - 1
    pages = F.explode(
        F.sequence(F.floor(start / PAGE_TOKENS), F.floor(last / PAGE_TOKENS))
    )
    distinct_positions_df = positions_df.select(
        position.cast("long").alias("position")
    ).distinct()
    positions_by_page_df = (
        distinct_positions_df.withColumn("page", F.floor(position / PAGE_TOKENS))
        .join(spark.read.parquet(f"{path}/segments").withColumn("page", pages), "page")
        .where(position.between(start, last))
        .groupBy("page", *SEGMENT_KEYS, "start")
        .agg(F.sort_array(F.collect_list("position")).alias("positions"))
    )
    return _with_segment_content(positions_by_page_df, path).mapInArrow(
        lookup_partition, "position long, token_id long"
    )
