"""Connected components: a distributed version for Spark edge tables, and a local one for bounded edge sets in a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.llm.hot_keys import skew_join_totals
from gaugecast.sources.storage import scratch_scope, materialize_parquet


def find_local_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each id's connected component. `left` and `right` are edge endpoints, as indices into `ids`.

    Tasks emit these roots instead of their edges, which bounds the output to one row per id regardless of the pair count.
    """
    roots = np.arange(len(ids))
    while len(left):
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("target")]


def _with_parents(edges: DataFrame) -> DataFrame:
    """Add the parent of each endpoint to `edges`, as `parent` and `targets_parent`. A root is its own parent."""
    edges_with_self_loops = edges.union(edges.select("target", "target"))
    nodes = materialize_parquet(
        edges_with_self_loops.groupBy("node").agg(
            F.min("target").alias("parent"), F.count("*").alias("degree")
        )
    )
    target_nodes = nodes.toDF("target", "targets_parent", "targets_degree")
    return skew_join_totals(
        skew_join_totals(edges, nodes, ["node"], "degree"),
        target_nodes,
        ["target"],
        "targets_degree",
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component_id`, the smallest id in its component.

    The smallest node of a component gets no row. In each iteration, every node takes its smallest
    neighbour as its parent, that edge is shortcut to the grandparent, and all other edges are rewired
    to the parents of their endpoints (Liu and Tarjan, 2019). Even a long chain converges in
    logarithmically many iterations. Iterations use aggregations and joins that keep a high-degree
    node's edges spread across partitions. Each result stays materialized until the next is written.
    """
    node, target, parent, target_parent = map(
        F.col, ("node", "target", "parent", "targets_parent")
    )
    with scratch_scope(edges_df.sparkSession) as scope:
        edges = materialize_parquet(
            edges_df.select(_orient_edge(*edges_df.columns))
            .where(node != target)
            .distinct()
        )
        while True:
            updated_edges = materialize_parquet(
                _with_parents(edges)
                .select(
                    *_orient_edge(
                        F.when(target == parent, node).otherwise(parent), target_parent
                    ),
                    ((target != parent) | (target != target_parent)).alias("changed"),
                )
                .where(node != target)
                .groupBy("node", "target")
                .agg(F.max("changed").alias("changed"))
            )
            edges = updated_edges.drop("changed")
            scope.free_all_but(edges)
            if updated_edges.where("changed").isEmpty():
                return scope.keep(edges.toDF("node", "component_id"))
