"""Line-level deduplication across documents, using only DataFrame functions.

Only line hashes are sorted, and the keep/drop decisions are returned as one small bitmap per document.
The text itself is not shuffled until a caller applies the bitmaps.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.llm.blocks import select_id_and_text, text_or_empty
from gaugecast.session import estimate_partitions_for_bytes
from gaugecast.sources.storage import materialize_parquet

WHITESPACE = " \t\n\v\f\r"
BITMAP_WORD_BITS = 64

# A key is hot if it has at least about this fraction of one partition's lines, as estimated from a sample.
HOT_KEY_FRACTION = 0.25
SAMPLED_LINES_PER_PARTITION = 200
_BYTES_PER_LINE = 64


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. ASCII lines use `lower`, which is equivalent there and much faster than `translate`."""
    is_ascii = F.octet_length(line) == F.length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )


def _bitmap_word_index(position: Column) -> Column:
    return F.floor(position / BITMAP_WORD_BITS).cast("int")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each line's position and its key's SHA-256 truncated to 128 bits (null if the key is too short)."""
    texts = select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(_split_lines(F.col("text"))).alias("position", "line"),
    )
    line = F.col("line")
    digest = F.unhex(F.substring(F.sha2(_ascii_lower(line), 256), 1, 32))
    stripped = lines.withColumn("line", F.btrim(line, F.lit(WHITESPACE)))
    return stripped.withColumn(
        "hash", F.when(F.length(line) >= min_length, digest)
    ).drop("line")


def _find_hot_keys(
    hashed_lines: DataFrame, n_lines: int, n_partitions: int
) -> DataFrame:
    """Return the `hash` and `first_document` of at most `n_partitions` / `HOT_KEY_FRACTION` hot keys.

    Sampling only decides which keys are treated as hot. `first_document` is computed from all of a key's lines.
    """
    sample = hashed_lines.sample(
        min(SAMPLED_LINES_PER_PARTITION * n_partitions / max(n_lines, 1), 1.0), seed=0
    )
    frequent_keys = (
        sample.groupBy("hash")
        .count()
        .where(F.col("count") >= HOT_KEY_FRACTION * SAMPLED_LINES_PER_PARTITION)
    )
    hot_keys = frequent_keys.orderBy(F.desc("count"), "hash").limit(
        int(n_partitions / HOT_KEY_FRACTION)
    )
    hot_lines = hashed_lines.join(F.broadcast(hot_keys), "hash", "left_semi")
    return materialize_parquet(
        hot_lines.groupBy("hash").agg(F.min("doc_id").alias("first_document"))
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the rows of the materialized `lines` whose key also appears in an earlier document."""
    hashed_lines = lines.where(F.col("hash").isNotNull())
    n_lines = lines.count()
    n_partitions = estimate_partitions_for_bytes(
        lines.sparkSession, n_lines * _BYTES_PER_LINE
    )
    hot_keys = F.broadcast(_find_hot_keys(hashed_lines, n_lines, n_partitions))
    hash_window = Window.partitionBy("hash").orderBy(
        F.col("doc_id").asc_nulls_last(), "position"
    )
    first_document = F.first("doc_id").over(
        hash_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    non_hot_lines = hashed_lines.join(hot_keys, "hash", "left_anti").repartitionByRange(
        n_partitions, "hash"
    )
    with_first_document = non_hot_lines.withColumn(
        "first_document", first_document
    ).unionByName(hashed_lines.join(hot_keys, "hash"))
    return with_first_document.where(
        ~F.col("doc_id").eqNullSafe(F.col("first_document"))
    )


def build_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return each document's `doc_id`, `text_hash`, `n_lines`, `n_dropped` and `keep`, a bitmap of lines to keep.

    Texts are split on line feeds; null or empty text is one empty line. A line's key is the line with
    ASCII whitespace trimmed and A-Z lowercased. For keys of at least `min_length` code points, all
    occurrences in the smallest `doc_id` containing the key are kept, and all others are dropped.
    Rows with the same `doc_id` count as one document, and a null `doc_id` sorts last. The result
    has one row per distinct `doc_id` and text; other columns are ignored.

    `keep` is sparse: it omits 64-bit words in which all lines are kept. It maps the index `w` of
    each remaining word to its bits, where bit `b` is set if line `64 * w + b` is kept.

    The hashes are range-partitioned once, and sorted by document and position. To avoid skew, hot
    keys bypass that shuffle and get their first document through a broadcast join.
    """
    lines = materialize_parquet(_hash_lines(docs, min_length))
    doc_keys = ["doc_id", "text_hash"]
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % BITMAP_WORD_BITS
    )
    drop_masks = _find_duplicate_lines(lines).select(
        *doc_keys,
        _bitmap_word_index(F.col("position")).alias("word"),
        bit_mask.alias("bits")
    )
    line_counts = lines.select(
        *doc_keys, (F.col("position") + 1).cast("long").alias("n_lines")
    )
    keep_entry = F.when(
        F.col("word").isNotNull(), F.struct("word", F.bitwise_not("bits"))
    )
    return (
        drop_masks.unionByName(line_counts, allowMissingColumns=True)
        .groupBy(*doc_keys, "word")
        .agg(F.bit_or("bits").alias("bits"), F.max("n_lines").alias("n_lines"))
        .groupBy(*doc_keys)
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).alias("n_dropped"),
            F.map_from_entries(F.sort_array(F.collect_list(keep_entry))).alias("keep"),
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's `text` to its kept lines, and add `n_lines` and `n_dropped` from `bitmaps`.

    All rows are preserved; null text, and text whose lines are all dropped, becomes empty. A document
    with no match in `bitmaps` keeps all its lines and has null counts.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("record"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    renamed_bitmaps = bitmaps.withColumnsRenamed(
        {"doc_id": "bitmap_id", "text_hash": "bitmap_hash"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("bitmap_id")) & (
        F.col("text_hash") == F.col("bitmap_hash")
    )

    def is_kept(_line: Column, position: Column) -> Column:
        bits = F.coalesce(
            F.try_element_at("keep", _bitmap_word_index(position)), F.lit(-1)
        )
        return F.getbit(bits, position % BITMAP_WORD_BITS) == 1

    text = F.coalesce("record.text", F.lit(""))
    filtered_text = F.when(
        F.col("n_dropped") > 0,
        F.array_join(F.filter(_split_lines(text), is_kept), "\n"),
    ).otherwise(text)
    record = F.col("record").withField("text", filtered_text)
    record = record.withField("n_lines", F.col("n_lines")).withField(
        "n_dropped", F.col("n_dropped")
    )
    return (
        keyed_docs.join(renamed_bitmaps, join_condition, "left")
        .select(record.alias("record"))
        .select("record.*")
    )
