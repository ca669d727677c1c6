"""N-gram Jaccard self-join, computed as a blocked sparse product of the incidence matrix with its transpose.

Bounds derived from set sizes prune rows (see `shingles`), then whole blocks of the product, and
finally individual overlap counts. No pruning step can drop a matching pair (an edge):

1. Two matching rows share an n-gram in their prefixes (`head`). Rows with such an n-gram are grouped
   under the smallest document that has it in its leading prefix, so the product is only needed
   within each candidate group.
2. A large group is split into slices, and each is first multiplied with itself and one anchor row.
   The edges found so far give the initial connected components.
3. Rows in a group's largest component need not be compared again, so a huge group of near-duplicates,
   or of transitively connected templated texts, takes time linear in its size.
4. For the remaining pairs, groups that share many rows are merged, so that two rows are compared
   once rather than once per group, and large slices are multiplied with each other.

Rows that are similar but not connected still need pairwise comparison, in tasks of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugecast.llm.blocks import flatten
from gaugecast.llm.components import connected_components
from gaugecast.llm.hot_keys import skew_join_totals
from gaugecast.llm.shingles import build_incidence_rows
from gaugecast.llm.sparse_product import (
    MAX_BLOCK_ENTRIES,
    ROW_OVERHEAD_ENTRIES,
    find_row_components,
)
from gaugecast.session import repartition_for_parallelism
from gaugecast.sources.storage import materialize_parquet

# Size limits for slices in the cross-slice join, as multiples of `slice_entries`. A task multiplies them
# block by block, so the row overhead there only needs to cover a row's memory footprint.
NARROWEST_SLICE, WIDEST_SLICE = 1 / 64, 2
ROW_OVERHEAD = 32
MIN_SLICES_PER_GROUP = 4

# Bit flags for a row's `kind`. Two rows need not be compared if they have a flag in common.
_FOLLOWS, _IN_MAIN_COMPONENT = 1, 2
_N_ROW_KINDS = 4


def _assign_candidate_groups(
    distinct_rows: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign each row to every `group` that may hold a match; `leads` marks assignment via its leading prefix."""
    size = F.col("size")
    leading_size = F.when(F.col("leads"), F.col("size"))
    prefix_ngrams = distinct_rows.select(
        "*", F.posexplode("head").alias("place", "n_gram")
    ).select(
        "n_gram",
        "row_key",
        "doc_id",
        "size",
        (F.col("place") < F.col("n_leading")).alias("leads"),
    )
    ngram_stats = prefix_ngrams.groupBy("n_gram").agg(
        F.count("*").alias("height"),
        F.min(F.when(F.col("leads"), F.col("doc_id"))).alias("group"),
        F.min(leading_size).alias("least"),
        F.max(leading_size).alias("most"),
    )
    shared_ngrams = materialize_parquet(
        ngram_stats.where((F.col("height") > 1) & F.col("group").isNotNull())
    )
    return (
        skew_join_totals(prefix_ngrams, shared_ngrams, ["n_gram"], "height")
        .where(
            (F.col("least") <= size)
            & (size * threshold.numerator <= F.col("most") * threshold.denominator)
        )
        .groupBy("group", "row_key", "doc_id", "size")
        .agg(F.max("leads").alias("leads"))
    )


def _assign_slices(members: DataFrame, slice_entries: int) -> DataFrame:
    """Assign each member a `slice`, and replicate each group's first member (its anchor) to all its slices."""
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.sum(F.col("size") + ROW_OVERHEAD_ENTRIES) / slice_entries).alias(
            "n_slices"
        ),
        F.min(F.struct("doc_id", "row_key")).alias("anchor"),
    )
    is_anchor = F.col("row_key") == F.col("anchor.row_key")
    hashed_slice = F.pmod(F.xxhash64("row_key"), "n_slices")
    slices = F.when(is_anchor, F.sequence(F.lit(0), F.col("n_slices") - 1)).otherwise(
        F.array(hashed_slice)
    )
    return skew_join_totals(
        members,
        materialize_parquet(group_stats.where(F.col("n_rows") > 1)),
        ["group"],
        "n_rows",
    ).select(*members.columns, "n_slices", F.explode(slices).alias("slice"))


def _find_roots(
    rows: pa.Table, id_col: str, threshold: Fraction, n_left: int = 0
) -> np.ndarray:
    shingle_sets = flatten(rows["shared"], np.int64)
    return find_row_components(
        rows[id_col].to_numpy(),
        rows["size"].to_numpy(),
        *shingle_sets,
        threshold,
        n_left
    )


def _join_within_slices(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Add a `root` column: the smallest `doc_id` in each member's connected component within its slice."""

    def add_roots(rows: pa.Table) -> pa.Table:
        return rows.append_column(
            "root", pa.array(_find_roots(rows, "doc_id", threshold))
        )

    schema = members.withColumn("root", F.col("doc_id")).schema.toNullable()
    return (
        repartition_for_parallelism(members, "group", "slice")
        .groupBy("group", "slice")
        .applyInArrow(add_roots, schema)
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, F.col("doc_id") == F.col("node"), "left")
    return joined.select(
        *rows.columns, F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _get_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return each group's `n_rows`, `main` component and `work` (twice the pairs that may still add an edge)."""

    def count_pairs(n_rows: Column, n_following: Column) -> Column:
        return (n_rows - n_following).cast("double") * (n_rows + n_following)

    component_pairs = count_pairs(F.col("n_members"), F.col("n_following"))
    return (
        members.groupBy("group", "component_id")
        .agg(
            F.count("*").alias("n_members"),
            F.count_if(~F.col("leads")).alias("n_following"),
        )
        .groupBy("group")
        .agg(
            F.sum("n_members").alias("n_rows"),
            F.max(F.struct(component_pairs, "component_id"))["component_id"].alias(
                "main"
            ),
            (
                count_pairs(F.sum("n_members"), F.sum("n_following"))
                - F.max(component_pairs)
            ).alias("work"),
        )
    )


def _merge_overlapping_groups(members: DataFrame) -> DataFrame:
    """Merge unresolved groups where that reduces comparisons, and return the members with their group totals.

    A group's merge key (`pool`) is derived from the smallest group that shares a row with it. Merging
    only adds candidate pairs, so no edge is lost.
    """

    def regroup_by_pool(pools: DataFrame) -> DataFrame:
        joined = skew_join_totals(
            members.drop("n_rows", "work"), pools, ["group"], "n_rows"
        )
        grouped = joined.groupBy(
            F.col("pool").alias("group"), "row_key", "size", "component_id"
        )
        return grouped.agg(F.max("leads").alias("leads"))

    with_min_group = members.withColumn(
        "first", F.min("group").over(Window.partitionBy("row_key"))
    )
    pools = materialize_parquet(
        with_min_group.groupBy("group", "n_rows", "work").agg(
            F.xxhash64(F.min("first")).alias("pool")
        )
    )
    negated_merged_work = _get_unresolved_groups(regroup_by_pool(pools)).select(
        "group", -F.col("work")
    )
    savings = (
        pools.select("pool", "work")
        .union(negated_merged_work)
        .groupBy("pool")
        .agg(F.sum("work").alias("saving"))
    )
    target_group = F.when(F.col("saving") > 0, F.col("pool")).otherwise(F.col("group"))
    merged = materialize_parquet(
        regroup_by_pool(
            materialize_parquet(
                pools.join(savings, "pool").withColumn("pool", target_group)
            )
        )
    )
    return skew_join_totals(
        merged, materialize_parquet(_get_unresolved_groups(merged)), ["group"], "n_rows"
    )


def _assign_slice_pairs(
    members: DataFrame, shingle_sets: DataFrame, slice_entries: int
) -> DataFrame:
    """Replicate each member, with its shingle set and `slice`, to every slice pair (`one`, `other`) that needs it.

    Each row kind is sliced separately, with slices no larger than all rows outside the main component combined.
    A few outliers are thus replicated to many small tiles, while a main-component row is shuffled only once.
    """
    kind, weights, n_slices = map(F.col, ("kind", "weights", "n_slices"))
    is_main = F.col("component_id") == F.col("main")
    is_follower = ~F.col("leads")
    row_kind = _IN_MAIN_COMPONENT * is_main.cast("int") + _FOLLOWS * is_follower.cast(
        "int"
    )
    members = members.select(
        "group", "row_key", "size", "component_id", row_kind.alias("kind")
    )
    kind_weights = (
        F.sum(F.when(kind == kind_id, F.col("size") + ROW_OVERHEAD).otherwise(0))
        for kind_id in range(_N_ROW_KINDS)
    )
    group_stats = materialize_parquet(
        members.groupBy("group").agg(
            F.count("*").alias("n_rows"), F.array(*kind_weights).alias("weights")
        )
    )
    min_size = F.lit(NARROWEST_SLICE * slice_entries)
    max_size = F.lit(WIDEST_SLICE * slice_entries)
    non_main_weight = weights[0] + weights[_FOLLOWS]
    total_weight = sum(weights[kind_id] for kind_id in range(_N_ROW_KINDS))
    slice_size = F.greatest(
        F.least(non_main_weight, total_weight / MIN_SLICES_PER_GROUP, max_size),
        min_size,
    )
    return (
        skew_join_totals(members, group_stats, ["group"], "n_rows")
        .join(shingle_sets, "row_key")
        .withColumn(
            "n_slices", F.transform(weights, lambda weight: F.ceil(weight / slice_size))
        )
        .withColumn(
            "slice",
            F.pmod(F.xxhash64("row_key"), F.get(n_slices, kind)) * _N_ROW_KINDS + kind,
        )
        .select("*", F.posexplode(n_slices).alias("other_kind", "n_others"))
        .where((kind.bitwiseAND(F.col("other_kind")) == 0) & (F.col("n_others") > 0))
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    "other_kind",
                    F.col("n_others") * _N_ROW_KINDS - 1,
                    F.lit(_N_ROW_KINDS),
                )
            ),
        )
        .withColumns(
            {
                "one": F.least("slice", "partner"),
                "other": F.greatest("slice", "partner"),
            }
        )
        .select("group", "one", "other", "slice", "component_id", "size", "shared")
    )


def _join_across_slices(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (`component_id`, `root`) edges for components that cross-slice matches connect to a smaller id."""

    def find_edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("slice", "ascending"), ("component_id", "ascending")])
        n_left = np.searchsorted(rows["slice"].to_numpy(), rows["other"][0].as_py())
        component_ids, first_indices = np.unique(
            rows["component_id"].to_numpy(), return_index=True
        )
        roots = _find_roots(rows, "component_id", threshold, n_left)[first_indices]
        return pa.table({"component_id": component_ids, "root": roots}).filter(
            component_ids != roots
        )

    tile_keys = ["group", "one", "other"]
    return (
        repartition_for_parallelism(members, *tile_keys, tasks_per_core=4)
        .groupBy(*tile_keys)
        .applyInArrow(find_edges, "component_id long, root long")
    )


def _add_cross_slice_edges(
    components: DataFrame,
    split_members: DataFrame,
    threshold: Fraction,
    slice_entries: int,
) -> DataFrame:
    """Update `components` with the cross-slice edges of groups that were split into multiple slices."""
    if split_members.isEmpty():
        return components
    members = materialize_parquet(
        _with_component(
            split_members.select(
                "group", "row_key", "doc_id", "size", "leads"
            ).distinct(),
            components,
        )
    )
    unresolved_groups = materialize_parquet(
        _get_unresolved_groups(members).where(F.col("work") > 0)
    )
    (max_pairs_per_row,) = unresolved_groups.agg(
        F.max(F.col("work") / F.col("n_rows"))
    ).first()
    if max_pairs_per_row is None:
        return components
    members = skew_join_totals(members, unresolved_groups, ["group"], "n_rows")
    if max_pairs_per_row * ROW_OVERHEAD_ENTRIES > slice_entries:
        members = _merge_overlapping_groups(members)
    shingle_sets = split_members.select("row_key", "shared").dropDuplicates(["row_key"])
    edges = materialize_parquet(
        _join_across_slices(
            _assign_slice_pairs(members, shingle_sets, slice_entries), threshold
        )
    )
    return (
        components if edges.isEmpty() else connected_components(components.union(edges))
    )


def find_jaccard_components(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    slice_entries: int = MAX_BLOCK_ENTRIES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest `doc_id` in its component).

    A text's shingle set holds its distinct n-grams of `n_words` words, after lowercasing A-Z and splitting
    on ASCII whitespace; a shorter text is a single shingle. Shingles are compared by 52-bit hashes. Two
    documents match if their Jaccard similarity is greater than or equal to `threshold`.

    A text without words, such as null, has an empty set and matches nothing. Rows with the same `doc_id`
    each produce an output row, all in one component. A null `doc_id` matches nothing and has a null
    `component_id`. Other columns are ignored. `slice_entries` only limits per-task memory.
    """
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words must be at least 1, and threshold above 0 and at most 1."
        )
    rational_threshold = Fraction(threshold).limit_denominator(10**6)
    rows = build_incidence_rows(docs, n_words, rational_threshold)
    candidates = rows.where(F.col("row_key").isNotNull())
    matrix = candidates.select("row_key", "shared").dropDuplicates(["row_key"])
    first_value_aggs = [
        F.first(name).alias(name) for name in ("size", "head", "n_leading")
    ]
    min_doc_id = F.min("doc_id").alias("doc_id")
    copy_count = F.count("*").alias("copies")
    distinct_rows = materialize_parquet(
        candidates.groupBy("row_key").agg(min_doc_id, copy_count, *first_value_aggs)
    )

    members = _assign_slices(
        materialize_parquet(
            _assign_candidate_groups(distinct_rows, rational_threshold)
        ),
        slice_entries,
    ).join(matrix, "row_key")
    is_split = F.col("n_slices") > 1
    slice_roots = materialize_parquet(
        _join_within_slices(members, rational_threshold).withColumn(
            "shared", F.when(is_split, F.col("shared"))
        )
    )
    representatives = distinct_rows.select(
        "row_key", F.col("doc_id").alias("root"), "copies"
    )
    duplicates = skew_join_totals(
        candidates, representatives.where(F.col("copies") > 1), ["row_key"], "copies"
    )
    edges = duplicates.select("doc_id", "root").union(
        slice_roots.select("doc_id", "root")
    )
    components = _add_cross_slice_edges(
        connected_components(edges),
        slice_roots.where(is_split),
        rational_threshold,
        slice_entries,
    )
    return _with_component(
        rows.select("doc_id", F.col("size").alias("n_shingles")), components
    )
