"""SparkSession setup and helpers for configuration, concurrency and partitioning."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8
INPUT_BYTES_PER_TASK = 2**20
MAX_BYTES_PER_TASK = 128 * 2**20
# Compressed reports expand to more than 10x their file size in a hash table or sort buffer.
FILE_BYTES_PER_PARTITION = 8 * 2**20

HUGE_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# Unless this is disabled, a join on station and date shuffles tables that are bucketed by station only.
REQUIRE_ALL_CLUSTER_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feature projections are wide, and the JVM does not JIT-compile methods larger than 8,000 bytes.
    HUGE_METHOD_LIMIT_SETTING: "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Large enough to keep a station's full history in the window operator's fast in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "100000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("gaugecast").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    On failure, actions that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the codegen method size limit of `build_session`, so wide projections are JIT-compiled."""
    return session_setting(
        spark, HUGE_METHOD_LIMIT_SETTING, DEFAULT_SETTINGS[HUGE_METHOD_LIMIT_SETTING]
    )


def allow_bucketed_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow bucketed tables to join on a superset of their bucket keys without a shuffle."""
    return session_setting(spark, REQUIRE_ALL_CLUSTER_KEYS_SETTING, "false")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that evaluating it starts no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions_for_bytes(spark: SparkSession, n_bytes: int) -> int:
    """Return the shuffle partition count, raised if needed to split `n_bytes` within `MAX_BYTES_PER_TASK`."""
    return max(get_shuffle_partitions(spark), n_bytes // MAX_BYTES_PER_TASK + 1)


def estimate_task_count(df: DataFrame, tasks_per_core: int = 1) -> int:
    """Scale the task count with input size, from `tasks_per_core` per core up to the shuffle partition count."""
    spark = df.sparkSession
    shuffle_partitions = get_shuffle_partitions(spark)
    min_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    return (
        max(
            min_tasks,
            min(shuffle_partitions, estimate_input_bytes(df) // INPUT_BYTES_PER_TASK),
        )
        if shuffle_partitions > min_tasks
        else min_tasks
    )


def repartition_for_parallelism(
    df: DataFrame, *keys: str, tasks_per_core: int = 1
) -> DataFrame:
    """Hash-partition `df` across all cores for work that is compute-heavy relative to its data size.

    The partition count is explicit because AQE sizes tasks by bytes alone and would coalesce
    this work into a few long-running tasks.
    """
    return df.repartition(estimate_task_count(df, tasks_per_core), *keys)


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `df` by `keys`, scaling the partition count with input file size to bound partition size.

    A subsequent aggregation or window on those keys needs no extra shuffle, and its task memory is
    independent of both the shuffle partition count and the input split size. `df` is returned
    unchanged if its input is small or not file-based.
    """
    num_partitions = estimate_partition_count(df)
    return df.repartition(num_partitions, *keys) if num_partitions else df


def estimate_partition_count(df: DataFrame) -> int | None:
    """Return the partition count for `repartition_by_input_size`, or None if `df` needs no repartitioning."""
    file_relations = (
        leaf for leaf in get_plan_leaves(df) if leaf.nodeName() == "LogicalRelation"
    )
    num_partitions = (
        _sum_estimated_bytes(file_relations) // FILE_BYTES_PER_PARTITION + 1
    )
    return (
        None
        if num_partitions == 1
        else max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def get_bucket_count(df: DataFrame) -> int:
    """Return the bucket count of the first source table of `df`, or 0 if it is not bucketed."""
    leaf = get_plan_leaves(df)[0]
    if leaf.nodeName() != "LogicalRelation" or not leaf.catalogTable().isDefined():
        return 0
    bucket_spec = leaf.catalogTable().get().bucketSpec()
    return bucket_spec.get().numBuckets() if bucket_spec.isDefined() else 0


def get_plan_leaves(df: DataFrame) -> list:
    """Return the leaf nodes of the analyzed logical plan of `df`, as JVM objects."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the total size of the source tables of `df`."""
    return _sum_estimated_bytes(get_plan_leaves(df))


def _sum_estimated_bytes(leaves: Iterable) -> int:
    return sum(int(str(leaf.stats().sizeInBytes())) for leaf in leaves)
