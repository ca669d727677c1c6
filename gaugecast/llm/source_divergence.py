"""Measure how far each source's term distribution diverges from other sources in the same language.

A *group* is a (language, source) pair. Each language's vocabulary consists of the terms that meet a
minimum document frequency. Each group assigns every vocabulary term a smoothed probability, stored in
integer billionths so that sums are exact. Storage is sparse: only terms that occur in a group get a
row, and all others take the group's `floor` probability.
"""

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.llm.blocks import MAX_BLOCK_BYTES, lengths_to_offsets, iter_text_blocks
from gaugecast.sources.storage import materialize_parquet

PROBABILITY_SCALE = 10**9

# A task aggregates and flushes its buffered counts once it holds this many.
MAX_BUFFERED_COUNTS = 2_000_000

# Groups are compared in tiles of roughly TERMS_PER_TILE terms by 2 * SOURCES_PER_BAND sources.
TERMS_PER_TILE = 8192
SOURCES_PER_BAND = 128

GROUP_KEYS = ["lang", "source"]

# Lowercases A-Z, keeps a-z and non-ASCII bytes, and replaces everything else with a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters else 0x20
    for byte in range(256)
).lower()


def count_terms(text: bytes) -> Counter[bytes]:
    """Count the occurrences of each term in a UTF-8 text. Long texts are tokenized in chunks."""
    normalized = text.translate(_TERM_TRANSLATION_TABLE)
    counts = Counter()
    start = 0
    while (end := normalized.find(b" ", start + MAX_BLOCK_BYTES)) >= 0:
        counts.update(normalized[start:end].split())
        start = end
    counts.update(normalized[start:].split())
    return counts


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    group_index: dict[tuple[str, str], int] = {}
    buffer: list[pa.Table] = []

    def flush() -> Iterator[pa.RecordBatch]:
        by_term = pa.concat_tables(buffer).group_by(
            ["group", "term"], use_threads=False
        )
        key_arrays = [pa.array(column, pa.string()) for column in zip(*group_index)]
        group_index.clear()
        buffer.clear()
        for batch in by_term.aggregate(
            [("count", "sum"), ("count", "count")]
        ).to_batches(2**16):
            columns = [
                *(key_array.take(batch["group"]) for key_array in key_arrays),
                *batch.drop_columns("group").columns,
            ]
            yield pa.record_batch(columns, [*GROUP_KEYS, "term", "count", "n_docs"])

    for block in iter_text_blocks(batches):
        group_ids = [
            group_index.setdefault(key, len(group_index))
            for key in zip(*(block[name].to_pylist() for name in GROUP_KEYS))
        ]
        terms, counts, terms_per_doc = [], [], []
        for doc_counts in map(count_terms, block["text"].to_pylist()):
            terms += doc_counts
            counts += doc_counts.values()
            terms_per_doc.append(len(doc_counts))
        columns = (
            np.repeat(np.int32(group_ids), terms_per_doc),
            pa.array(terms, pa.binary()),
            pa.array(counts, pa.int32()),
        )
        buffer.append(pa.table(columns, ["group", "term", "count"]))
        if sum(map(len, buffer)) + len(group_index) >= MAX_BUFFERED_COUNTS:
            yield from flush()
    if buffer:
        yield from flush()


def _select_non_null_strings(docs_df: DataFrame, *columns: str) -> DataFrame:
    return docs_df.select(
        [
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in columns
        ]
    )


def term_counts(docs_df: DataFrame) -> DataFrame:
    """Return the term frequency (`count`) and document frequency (`n_docs`) per `lang`, `source` and `term`.

    A term is a run of ASCII letters and non-ASCII characters. Only A-Z is lowercased.
    """
    texts_df = _select_non_null_strings(docs_df, *GROUP_KEYS, "text").withColumn(
        "text", F.col("text").cast("binary")
    )
    partial_counts_df = texts_df.mapInArrow(
        _count_partition_terms,
        "lang string, source string, term binary, count long, n_docs long",
    )
    # Tasks have already pre-aggregated, so repartition first to skip Spark's partial aggregation before the shuffle.
    partitioned_df = partial_counts_df.withColumn(
        "term", F.col("term").cast("string")
    ).repartition(*GROUP_KEYS, "term")
    return partitioned_df.groupBy(*GROUP_KEYS, "term").agg(
        F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs")
    )


def _smoothed_probability(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Return 1 + floor(PROBABILITY_SCALE * (count + smoothing) / (total + smoothing * n_terms)), or 0 with no terms."""
    numerator = f"CAST({count_expr} + {smoothing} AS DECIMAL(20)) * {PROBABILITY_SCALE}"
    return F.expr(
        f"coalesce(1 + {numerator} DIV nullif({total_expr} + {smoothing} * n_terms, 0), 0)"
    )


def compute_term_distributions(
    docs_df: DataFrame, min_docs: int = 30, smoothing: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Compute each group's distribution over the terms found in at least `min_docs` rows of its language.

    Returns two DataFrames backed by materialized tables. The first has one row per group, including groups
    with no terms: the language's vocabulary size (`n_terms`) and the probability of an unseen term (`floor`).
    The second has one row per group and vocabulary `term` that occurs in it: the term's probability in the
    group (`share`) and in the whole language (`lang_share`).
    """
    counts_df = materialize_parquet(term_counts(docs_df))
    lang_counts_df = counts_df.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("n_docs").alias("n_docs")
    )
    vocab_df = materialize_parquet(
        lang_counts_df.where(F.col("n_docs") >= min_docs).drop("n_docs")
    )
    vocab_counts_df = materialize_parquet(
        counts_df.drop("n_docs").join(vocab_df, ["lang", "term"])
    )
    lang_totals_df = vocab_df.groupBy("lang").agg(
        F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total")
    )
    groups_df = materialize_parquet(
        _select_non_null_strings(docs_df, *GROUP_KEYS)
        .withColumn("count", F.lit(0))
        .unionByName(vocab_counts_df.select(*GROUP_KEYS, "count"))
        .groupBy(GROUP_KEYS)
        .agg(F.sum("count").alias("total"))
        .join(lang_totals_df, "lang", "left")
        .fillna(0)
    )
    probs_df = vocab_counts_df.join(groups_df, GROUP_KEYS).select(
        *GROUP_KEYS,
        "term",
        _smoothed_probability("count", "total", smoothing).alias("share"),
        _smoothed_probability("lang_count", "lang_total", smoothing).alias(
            "lang_share"
        ),
    )
    return groups_df.select(
        *GROUP_KEYS,
        "n_terms",
        _smoothed_probability("0", "total", smoothing).alias("floor"),
    ), materialize_parquet(probs_df)


def _compute_tile_distances(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """For each pair of groups in a tile, compute what its terms add to the distance implied by the floors alone.

    Uses |p - q| = p + q - 2 min(p, q). If a term is absent from the group with the lower floor, that
    floor is the minimum, so only the terms present in that group need to be scanned.
    """
    lang, _, first_band, second_band = key
    groups = rows.filter(rows["term"].is_null()).sort_by(
        [("floor", "ascending"), ("source", "ascending")]
    )
    entries = rows.filter(rows["term"].is_valid())
    group_idx = pc.index_in(
        entries["source"], groups["source"].combine_chunks()
    ).to_numpy()
    encoded_terms = entries["term"].combine_chunks().dictionary_encode()
    probs = entries["share"].to_numpy()
    floors = groups["floor"].to_numpy()
    bands = groups["band"].to_numpy()
    term_idx = encoded_terms.indices.to_numpy()

    prob_matrix = np.tile(floors, (len(encoded_terms.dictionary), 1))
    prob_matrix[term_idx, group_idx] = probs
    mass_above_floor = prob_matrix.sum(axis=0) - len(prob_matrix) * floors
    terms_by_group = np.split(
        term_idx[np.argsort(group_idx)],
        lengths_to_offsets(np.bincount(group_idx, minlength=len(floors)))[1:-1],
    )
    shared_mass = np.array(
        [
            (
                np.minimum(prob_matrix[terms], prob_matrix[terms, i, None]) - floors[i]
            ).sum(0)
            for i, terms in enumerate(terms_by_group)
        ]
    )
    low_idx, high_idx = np.nonzero(
        np.triu((bands[:, None] != bands) | (first_band == second_band), 1)
    )
    return pa.table(
        {
            "lang": pa.repeat(lang, len(low_idx)),
            "source": groups["source"].take(low_idx),
            "other": groups["source"].take(high_idx),
            "of_floors": (floors[high_idx] - floors[low_idx])
            * groups["n_terms"][0].as_py(),
            "added": mass_above_floor[low_idx]
            + mass_above_floor[high_idx]
            - 2 * shared_mass[low_idx, high_idx],
        }
    )


def compute_source_distances(groups_df: DataFrame, probs_df: DataFrame) -> DataFrame:
    """Compute the L1 `distance` between the term distributions of each group and each `other` source in its language.

    Takes the output of `compute_term_distributions`. Terms are hashed into slices and sources into bands.
    Each task compares two bands on one slice, which bounds memory for large vocabularies or many sources.
    """
    band_counts_df = groups_df.groupBy("lang").agg(
        F.ceil(F.count("*") / SOURCES_PER_BAND).alias("n_bands")
    )
    groups_df = groups_df.join(band_counts_df, "lang").withColumn(
        "band", F.pmod(F.xxhash64("source"), "n_bands")
    )
    n_slices = F.greatest(F.ceil(F.col("n_terms") / TERMS_PER_TILE), F.lit(1))
    entries_df = (
        probs_df.drop("lang_share")
        .join(groups_df, GROUP_KEYS)
        .withColumn("slice", F.pmod(F.xxhash64("term"), n_slices))
    )
    group_slices_df = groups_df.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    tile_distances_df = (
        entries_df.unionByName(group_slices_df, allowMissingColumns=True)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_bands") - 1)))
        .withColumns(
            {
                "first_band": F.least("band", "partner"),
                "second_band": F.greatest("band", "partner"),
            }
        )
        .drop("partner", "n_bands")
        .groupBy("lang", "slice", "first_band", "second_band")
        .applyInArrow(
            _compute_tile_distances,
            "lang string, source string, other string, of_floors long, added long",
        )
    )
    distances_df = tile_distances_df.groupBy(*GROUP_KEYS, "other").agg(
        (F.max("of_floors") + F.sum("added")).alias("distance")
    )
    reversed_pair = F.struct(
        F.col("other").alias("source"), F.col("source").alias("other")
    )
    return distances_df.select(
        "lang",
        F.inline(F.array(F.struct("source", "other"), reversed_pair)),
        "distance",
    )


def _rank_within_group(
    rows: DataFrame, part: str, item_col: str, value: Column
) -> DataFrame:
    report_df = rows.select(
        *GROUP_KEYS,
        F.lit(part).alias("part"),
        F.col(item_col).alias("item"),
        value.alias("value"),
    )
    return report_df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(GROUP_KEYS).orderBy(F.desc("value"), "item")
        ),
    )


def audit_sources(
    docs_df: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Build a two-part report per group, with columns `lang`, `source`, `part`, `item`, `value` and `rank`.

    Part "pair" ranks all other sources in the language by `compute_source_distances`. Part "term" ranks
    the group's `top_terms` terms by how much their probability exceeds the language-wide probability.
    Ties are broken by item in UTF-8 order. Null `text`, `lang` and `source` are treated as empty strings,
    duplicate rows are all counted, texts are never truncated, and no other columns are read.
    A language with an empty vocabulary has distances of 0 and no terms. Empty input returns no rows.
    """
    groups_df, probs_df = compute_term_distributions(docs_df, min_docs, smoothing)
    pairs_df = _rank_within_group(
        compute_source_distances(groups_df, probs_df),
        "pair",
        "other",
        F.col("distance"),
    )
    excess_prob = F.col("share") - F.col("lang_share")
    terms_df = _rank_within_group(
        probs_df.where(excess_prob > 0), "term", "term", excess_prob
    )
    return pairs_df.unionByName(terms_df.where(F.col("rank") <= top_terms))
