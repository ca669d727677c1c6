"""Test the external shuffle: exact Fisher-Yates within each bucket, and balanced, complete, deterministic shards."""

from collections import Counter

import numpy as np
import pytest
from corpora import to_multiset, documents, make_edge_case_rows, generate_prose
from pyspark.sql import functions as F

from gaugecast.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from gaugecast.session import create_small_dataframe


def test_fisher_yates_matches_in_place_swaps(spark):
    rng = np.random.default_rng(0)
    cases = [
        rng.integers(0, np.arange(size) + 1).tolist() for size in [*range(1, 40), 700]
    ]
    cases += [[0] * 33, list(range(33)), [0, *range(63)], [0, *range(64)]]
    draws_df = create_small_dataframe(
        spark, [(case,) for case in cases], "draws array<long>"
    )
    permutation_col = fisher_yates(
        F.size("draws"), lambda step: F.col("draws")[step.cast("int")]
    )
    for case, permutation in draws_df.select("draws", permutation_col).collect():
        items = list(range(len(case)))
        for step, swap_index in enumerate(case):
            items[step], items[swap_index] = items[swap_index], items[step]
        assert sorted((position, item) for item, position in permutation) == list(
            enumerate(items)
        )


def assert_shards_balanced_and_contiguous(rows, n_shards):
    counts = Counter(row.shard for row in rows)
    assert (
        set(counts) <= set(range(n_shards))
        and np.ptp([counts[shard] for shard in range(n_shards)]) <= 1
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in counts for n in range(counts[shard])
    }


def test_writes_each_edge_case_and_duplicate_row_exactly_once(spark, tmp_path):
    rows = (
        make_edge_case_rows([generate_prose(0, 30_000), *["equal text"] * 300])
        + [(1, "wholly repeated")] * 2500
    )
    docs_df = documents(spark, rows).withColumn(
        "tags", F.create_map(F.lit("a"), "doc_id")
    )
    written_rows = write_shards(
        shuffle_into_shards(docs_df, 7, bucket_bytes=20_000), str(tmp_path / "shards")
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in written_rows) == to_multiset(
        rows
    )
    assert all(
        row.tags == {"a": row.doc_id} and row.bucket == "bucket" for row in written_rows
    )
    assert_shards_balanced_and_contiguous(written_rows, 7)
    assert len({row.shard for row in written_rows if row.text == "equal text"}) == 7


def test_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(n_partitions, seed):
        docs_df = documents(
            spark, [(doc_id, "text") for doc_id in range(1000)], n_partitions
        )
        rows = (
            shuffle_into_shards(docs_df, 3, seed, bucket_bytes=30_000)
            .select("shard", "slot", "doc_id")
            .collect()
        )
        assert_shards_balanced_and_contiguous(rows, 3)
        return [row.doc_id for row in sorted(rows)]

    doc_ids = get_shuffled_ids(2, seed=1)
    assert doc_ids == get_shuffled_ids(5, seed=1) != get_shuffled_ids(2, seed=2)
    assert (
        abs(np.corrcoef(doc_ids, range(1000))[0, 1]) < 0.1
        and abs(np.corrcoef(doc_ids[1:], doc_ids[:-1])[0, 1]) < 0.1
    )


@pytest.mark.parametrize("n_rows", [0, 5])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    sharded_df = shuffle_into_shards(
        documents(spark, [(doc_id, None) for doc_id in range(n_rows)]), 24
    )
    rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert len(rows) == n_rows
    assert_shards_balanced_and_contiguous(rows, 24)
