"""Pipeline from raw documents to packed training sequences: two filters, two deduplication stages, and packing.

Each stage takes the Spark session, the previous stage's output, and the input directory.
The filters are trained on the labelled documents in that directory. Every stage except the last
returns a subset of its input rows with all columns unchanged, regardless of their names. Empty
input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.exact_dedup import mark_exact_duplicates
from gaugecast.llm.jaccard_join import find_jaccard_components
from gaugecast.llm.jobs import (
    QUALITY_CONFIG,
    TOXICITY_CONFIG,
    pack_with_checksums,
    read_corpus_table,
)
from gaugecast.sources.storage import resolve_output_dir, scratch_scope, write_table


def _with_positional_names(docs: DataFrame) -> DataFrame:
    """Rename all columns except `doc_id` and `text` by position to avoid collisions with operator output."""
    names = (
        name if name.lower() in ("doc_id", "text") else f"_{index}"
        for index, name in enumerate(docs.columns)
    )
    return docs.toDF(*names)


def _restore_columns(docs: DataFrame, filtered_df: DataFrame) -> DataFrame:
    """Drop operator-added columns from `filtered_df` and restore the column names of `docs`."""
    return filtered_df.select(filtered_df.columns[: len(docs.columns)]).toDF(
        *docs.columns
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.3 or higher.

    Null and empty texts are kept. Duplicate rows get the same outcome.
    """
    scored_df = TOXICITY_CONFIG.model(spark, sf_dir).transform(
        _with_positional_names(docs)
    )
    return _restore_columns(docs, scored_df.where(~TOXICITY_CONFIG.is_predicted()))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a quality score below 0.5.

    Null and empty texts are dropped. Duplicate rows get the same outcome.
    """
    scored_df = QUALITY_CONFIG.model(spark, sf_dir).transform(
        _with_positional_names(docs)
    )
    return _restore_columns(docs, scored_df.where(QUALITY_CONFIG.is_predicted()))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest `doc_id`.

    Null text is treated as empty, and null ids sort last.
    """
    return _restore_columns(
        docs, mark_exact_duplicates(_with_positional_names(docs)).where("kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest `doc_id` in each connected component.

    Documents are connected at a Jaccard similarity threshold of 0.8 on 5-word shingles. Rows with no
    words or a null id belong to no component and are kept. Rows that share an id are kept or dropped together.
    """
    components_df = find_jaccard_components(docs, n_words=5, threshold=0.8)
    duplicates_df = components_df.where(
        F.col("doc_id") != F.col("component_id")
    ).select(F.col("doc_id").alias("copy_id"))
    return _restore_columns(
        docs,
        _with_positional_names(docs).join(
            duplicates_df, F.col("doc_id") == F.col("copy_id"), "left_anti"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per document chunk.

    Null text is encoded as just the end-of-text token. Duplicate rows and rows with null or duplicate
    ids are packed as separate documents. Chunks of equal length are ordered deterministically by id
    and text. Other columns are ignored.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet under the stage name and read back. Its intermediate
    results are released as soon as the write completes.
    """
    docs = read_corpus_table(spark, sf_dir)
    output_root = resolve_output_dir(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
