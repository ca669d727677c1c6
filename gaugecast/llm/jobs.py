"""Jobs that run each operator on a folder of Parquet tables: `documents`, `labels`, `embeddings` and `benchmark`.

Each job returns a compact report of the operator's output, with digests in place of texts and token ids.
"""

from collections.abc import Callable
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.llm.blocks import select_id_and_text, text_or_empty
from gaugecast.llm.byte_bpe import encode_texts, read_ranks
from gaugecast.llm.centroid_clustering import cluster_vectors
from gaugecast.llm.decontamination import find_benchmark_overlaps
from gaugecast.llm.embedding_dedup import mark_near_duplicate_vectors
from gaugecast.llm.exact_dedup import mark_exact_duplicates
from gaugecast.llm.jaccard_join import find_jaccard_components
from gaugecast.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from gaugecast.llm.packing import pack_documents
from gaugecast.llm.quality import QualityModel, fit_quality
from gaugecast.llm.sharding import shuffle_into_shards, write_shards
from gaugecast.llm.source_divergence import audit_sources
from gaugecast.llm.token_files import read_token_files, write_token_files
from gaugecast.llm.tokenizing import resolve_vocabulary_path
from gaugecast.llm.toxicity import ToxicityModel, fit_toxicity
from gaugecast.sources.storage import frees_scratch, resolve_output_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
DOC_ID_BYTES = 8


def get_reference_sql(name: str) -> str:
    """Return the DuckDB query over the input tables that reproduces job `name`, as far as SQL can."""
    return (files("gaugecast.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table `name` from an input folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class ClassifierConfig:
    """Training configuration for one column of `labels`. One of `n_folds` folds is held out for evaluation."""

    label: str
    fit: Callable[[DataFrame, DataFrame], QualityModel | ToxicityModel]
    n_folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        """Return whether a row is held out from training; false for a null `doc_id`."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.held_out_fold
        )

    def is_predicted(self) -> Column:
        """Return whether a row's `score` meets the threshold for predicting label 1."""
        return F.col("score") >= self.threshold

    def model(self, spark: SparkSession, folder: str) -> QualityModel | ToxicityModel:
        """Train a model on the folder's labelled documents, excluding the held-out fold."""
        labels = read_corpus_table(spark, folder, "labels").select(
            "doc_id", F.col(self.label).alias("label")
        )
        return self.fit(
            read_corpus_table(spark, folder), labels.where(~self.is_held_out())
        )

    def report(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return `doc_id`, `held_out`, `score` and `predicted` for every document in the folder."""
        scored = self.model(spark, folder).transform(
            select_id_and_text(read_corpus_table(spark, folder))
        )
        predicted = self.is_predicted().cast("int").alias("predicted")
        return scored.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


QUALITY_CONFIG = ClassifierConfig(
    "quality", fit_quality, n_folds=3, held_out_fold=1, threshold=0.5
)
TOXICITY_CONFIG = ClassifierConfig(
    "toxic", fit_toxicity, n_folds=4, held_out_fold=2, threshold=0.3
)


@frees_scratch
def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's probability of being high quality, using compression features."""
    return QUALITY_CONFIG.report(spark, input_dir)


@frees_scratch
def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, accounting for obfuscated insults."""
    return TOXICITY_CONFIG.report(spark, input_dir)


def pack_with_checksums(
    docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` with end-of-document token 0, and return the pieces with their `token_ids` and CRC-32 checksums."""
    pieces = pack_documents(
        docs,
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
        end_id=0,
        capacity=capacity,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def best_fit_packing(
    spark: SparkSession,
    input_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences, and report each piece's sequence and offset."""
    return pack_with_checksums(
        read_corpus_table(spark, input_dir), capacity, tokenizer_dir
    ).drop("token_ids")


@frees_scratch
def token_id_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files under `tokens`, with end-of-document token 2, and report their contents."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, input_dir), path, tokenizer_path, end_id=2
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


@frees_scratch
def line_dedup(spark: SparkSession, input_dir: str, min_length: int = 10) -> DataFrame:
    """Keep each duplicate line only in the first document containing it, and report line counts and text digests."""
    docs = select_id_and_text(read_corpus_table(spark, input_dir))
    deduplicated = apply_keep_bitmaps(docs, build_keep_bitmaps(docs, min_length))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


@frees_scratch
def shuffled_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    n_shards: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Shuffle all documents into `shards` of equal row counts, and report each document's shard and slot.

    `law` is the quantity balanced across shards. Changing the shard count requires a full reshuffle,
    so `grown_shard` (the shard a row would move to) is always null.
    """
    sharded = shuffle_into_shards(read_corpus_table(spark, input_dir), n_shards, seed)
    return write_shards(
        sharded, f"{resolve_output_dir(spark, output_dir)}/shards"
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + DOC_ID_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


@frees_scratch
def exact_dedup(
    spark: SparkSession, input_dir: str, keep: str = "largest"
) -> DataFrame:
    """Group documents with identical text, and report which one is kept from each group."""
    marked = mark_exact_duplicates(
        select_id_and_text(read_corpus_table(spark, input_dir)), keep=keep
    )
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("text", 256).alias("text_sha256"),
    )


@frees_scratch
def byte_bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and the decoded text."""
    ranks = read_ranks(resolve_vocabulary_path(RANKS_FILE, tokenizer_dir))
    return encode_texts(
        select_id_and_text(read_corpus_table(spark, input_dir)), ranks, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


@frees_scratch
def jaccard_groups(
    spark: SparkSession, input_dir: str, n_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return find_jaccard_components(
        read_corpus_table(spark, input_dir), n_words, threshold
    )


@frees_scratch
def embedding_near_dedup(
    spark: SparkSession, input_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Group each label's embeddings by cosine similarity, and report which one is kept from each group."""
    return mark_near_duplicate_vectors(
        read_corpus_table(spark, input_dir, "embeddings"), threshold
    )


@frees_scratch
def source_divergence(
    spark: SparkSession,
    input_dir: str,
    min_docs: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """For each source, rank the other sources in its language by distance, and rank its most distinctive terms."""
    return audit_sources(
        read_corpus_table(spark, input_dir), min_docs, smoothing, top_terms
    )


@frees_scratch
def benchmark_contamination(
    spark: SparkSession, input_dir: str, window: int = 10
) -> DataFrame:
    """Report how many words of each document overlap a benchmark passage, and which items they match."""
    docs, benchmark = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_benchmark_overlaps(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


@frees_scratch
def centroid_clusters(
    spark: SparkSession,
    input_dir: str,
    n_clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
    dimensions: int = 64,
) -> DataFrame:
    """Cluster the embeddings with k-means in exact integer arithmetic, and report each one's cluster and distance."""
    clustered = cluster_vectors(
        read_corpus_table(spark, input_dir, "embeddings"),
        n_clusters,
        rounds,
        seed,
        dimensions,
    )
    centroid_csv = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clustered.withColumn("centroid_sha256", F.sha2(centroid_csv, 256)).drop(
        "centroid"
    )
