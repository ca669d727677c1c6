"""Test joins on skewed keys, where one key accounts for a large share of the rows."""

import pytest
from corpora import to_multiset
from pyspark.sql import functions as F

from gaugecast.llm.hot_keys import skew_join_totals


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins so small tables are shuffled like large ones."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_rows_and_totals(spark, key_expr, n_rows=2400):
    df = spark.range(n_rows, numPartitions=8).select(
        "id", F.expr(key_expr).alias("key")
    )
    return df, df.groupBy("key").agg(
        F.count("*").alias("n_rows"), F.min("id").alias("first")
    )


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("key", "n_rows"),
    [
        ("if(id % 3 = 0, -1, id div 4)", 900),
        ("if(id % 3 = 0, null, id)", 900),
        ("id", 900),
        ("id % 2", 9),
        ("id", 0),
    ],
)
def test_skew_join_matches_inner_join(spark, key, n_rows):
    df, totals_df = make_rows_and_totals(spark, key, n_rows)
    joined_df = skew_join_totals(df, totals_df, ["key"], "n_rows")
    expected_df = df.join(totals_df, "key")
    assert joined_df.columns == expected_df.columns
    assert to_multiset(joined_df) == to_multiset(expected_df)


def test_hot_key_is_spread_across_partitions(
    spark, many_ranges, no_automatic_broadcast
):
    df, totals_df = make_rows_and_totals(spark, "if(id % 3 = 0, -1, id)")
    assert max_partition_rows(df.join(totals_df, "key").where("n_rows > 0")) > 800
    assert (
        max_partition_rows(
            skew_join_totals(df, totals_df, ["key"], "n_rows").where("n_rows > 0")
        )
        < 300
    )
