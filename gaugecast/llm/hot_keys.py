"""Join per-key aggregates back to their source rows when the join key may be heavily skewed.

Adaptive query execution (AQE) does not handle this case. It only splits a skewed join when both sides
come directly from a shuffle, which is not true of a side aggregated by the join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.session import get_shuffle_partitions


def skew_join_totals(
    rows: DataFrame, totals: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    """Inner join `rows` with `totals`, which has one row per key and that key's row count in `count_col`.

    A key is hot if it has more rows than the average shuffle partition. There are therefore fewer hot
    keys than partitions, so their totals are broadcast and their rows are not shuffled.
    Both inputs are read more than once and should be materialized.
    """
    n_rows, max_key_count = totals.agg(F.sum(count_col), F.max(count_col)).first()
    hot_key_threshold = (n_rows or 0) // get_shuffle_partitions(rows.sparkSession)
    if not n_rows or max_key_count <= hot_key_threshold:
        return rows.join(totals, keys)
    hot_totals = F.broadcast(totals.where(F.col(count_col) > hot_key_threshold))
    return rows.join(hot_totals, keys).unionByName(
        rows.join(hot_totals, keys, "left_anti").join(totals, keys)
    )
