"""Sort-based exact deduplication. Full contents are compared, so hash collisions cannot cause false matches."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugecast.sources.storage import materialize_parquet

DEDUP_COLUMNS = ("keep_id", "group_size", "kept")
RANGE_KEY_PREFIX_BYTES = 32
ROWS_PER_RANGE = 2**36

Normalizer = Callable[[Column], Column]


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase `text`, collapse runs of whitespace and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _find_duplicate_runs(
    batches: Iterator[pa.RecordBatch], text_field: int | None
) -> Iterator[pa.RecordBatch]:
    """Find runs of identical content in sorted batches and mark the first row of each run as kept.

    A run at a batch boundary may continue in another batch. Its rows get an `open_run` id, which
    increases in sort order, and its first row also carries the content. If `text_field` is set, the
    content is read from that record field, which avoids transferring it twice.
    """
    row_offset = TaskContext.get().partitionId() * ROWS_PER_RANGE
    for batch in batches:
        content = (
            batch["content"]
            if text_field is None
            else batch["record"].field(text_field)
        )
        content = content.cast(pa.binary()).fill_null(b"")
        checksum = batch["checksum"].to_numpy()
        is_run_start = np.append(
            True, pc.not_equal(content[1:], content[:-1]).to_numpy(False)
        )
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        is_boundary_run = (checksum == checksum[0]) | (checksum == checksum[-1])
        yield pa.record_batch(
            {
                "record": batch["record"],
                "keep_id": batch["doc_id"].take(run_starts[run_ids]),
                "group_size": np.bincount(run_ids)[run_ids],
                "kept": is_run_start,
                "open_run": pa.array(
                    row_offset + run_starts[run_ids], mask=~is_boundary_run
                ),
                "content": content.take(
                    pa.array(
                        np.arange(len(batch)), mask=~(is_boundary_run & is_run_start)
                    )
                ),
            }
        )
        row_offset += len(batch)


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Return the rows of boundary runs, merging runs with identical content. Only the first row of each run is compared."""
    run_heads = runs.where(F.col("content").isNotNull())
    groups = run_heads.groupBy("content").agg(
        F.min("open_run").alias("first_run"),
        F.min_by("keep_id", "open_run").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )
    run_groups = (
        run_heads.select("open_run", "content").join(groups, "content").drop("content")
    )
    rows = runs.select("record", "kept", "open_run").join(run_groups, "open_run")
    return rows.withColumn(
        "kept", F.col("kept") & (F.col("open_run") == F.col("first_run"))
    )


def mark_exact_duplicates(
    docs: DataFrame, normalize: Normalizer | None = None, keep: str = "smallest"
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to `docs`, replacing any existing columns with those names.

    Rows are duplicates if their texts are byte-identical after `normalize`; null text is treated as
    empty. Exactly one row per group is `kept`, even among fully identical rows: one with the "smallest"
    or "largest" `doc_id`, depending on `keep`. A null `doc_id` is kept only if the group has no non-null id.

    Rows are sorted by content prefix, then checksum, then full content. Range partitioning omits the
    full content, so the sampled range bounds stay small regardless of text length. It also includes
    `doc_id` and the input partition id, so a very large duplicate group is spread across partitions.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError('keep must be "smallest" or "largest".')
    text = F.coalesce("record.text", F.lit(""))
    content = (
        F.coalesce(normalize(text), F.lit("")).cast("binary")
        if normalize
        else text.cast("binary")
    )
    id_order = (
        F.col("doc_id").asc_nulls_last()
        if keep == "smallest"
        else F.col("doc_id").desc_nulls_last()
    )
    records = docs.drop(*DEDUP_COLUMNS).select(F.struct("*").alias("record"))
    sorted_records = (
        records.select(
            "record",
            F.col("record.doc_id").cast("long").alias("doc_id"),
            F.substring(content, 1, RANGE_KEY_PREFIX_BYTES).alias("lead"),
            F.xxhash64(content).alias("checksum"),
            F.spark_partition_id().alias("origin"),
        )
        .repartitionByRange("lead", "checksum", id_order, "origin")
        .sortWithinPartitions("lead", "checksum", content, id_order)
        .select("record", "doc_id", "checksum", content.alias("content"))
    )
    run_schema = StructType.fromDDL(
        "keep_id long, group_size long, kept boolean, open_run long, content binary"
    )
    fields = [(name.lower(), dtype) for name, dtype in docs.drop(*DEDUP_COLUMNS).dtypes]
    text_field = (
        fields.index(("text", "string"))
        if not normalize and ("text", "string") in fields
        else None
    )
    udf_input = sorted_records if text_field is None else sorted_records.drop("content")
    find_runs = partial(_find_duplicate_runs, text_field=text_field)
    runs = materialize_parquet(
        udf_input.mapInArrow(find_runs, StructType([*records.schema, *run_schema]))
    )
    interior_runs = runs.where(F.col("open_run").isNull())
    return interior_runs.select("record.*", *DEDUP_COLUMNS).union(
        _merge_boundary_runs(runs).select("record.*", *DEDUP_COLUMNS)
    )
