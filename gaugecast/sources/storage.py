"""Durable storage for intermediate results and output tables on any file system Spark supports.

Outputs are written to a staging path and published by renaming, so a failed job leaves the previous
version intact. Intermediate results are deleted when their `scratch_scope` exits. Only directories
created by the running job are ever deleted.
"""

import atexit
import datetime
import hashlib
import shutil
import string
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial, reduce, wraps
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugecast.session import (
    limit_codegen_method_size,
    run_concurrently,
    get_plan_leaves,
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert `path` to a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Spark URI, so tasks can open individual files."""
    return FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe=string.punctuation)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(
    spark: SparkSession, pattern: str, limit: int | None = None
) -> list[str]:
    """List the files and directories matching the glob `pattern`, up to `limit` if given."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in islice(fs.globStatus(hadoop_path) or (), limit)
    ]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_version(spark: SparkSession, path: str) -> str:
    """Return a version string built from the file's size and modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getLen()}-{status.getModificationTime()}"


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory `path` has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not rename {source} to {target}.")


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def _hidden_sibling_path(spark: SparkSession, path: str, suffix: str) -> str:
    """Return a dot-prefixed sibling of `path`, which Spark's readers ignore."""
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    return hadoop_path.suffix(f"/../.{hadoop_path.getName()}.{suffix}").toString()


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Mark `path` as a job output with a sibling marker file, and return `path`.

    Raises FileExistsError if `path` exists but was not written by a job. Every overwrite goes through
    this check, so a mistyped output directory cannot destroy unrelated files.
    """
    marker_path = _hidden_sibling_path(spark, path, "gaugecast")
    if not exists(spark, marker_path):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by a gaugecast job, so it will not be replaced."
            )
        touch(spark, marker_path)
    return path


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` only if the block succeeds.

    The previous version is backed up in the sibling directory `.<name>.earlier`, under its replacement time.
    """
    staging_path = _hidden_sibling_path(
        spark, claim_output_path(spark, path), f"draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_path
        with ExitStack() as rollback:
            if exists(spark, path):
                now = datetime.datetime.now(datetime.timezone.utc)
                backup_path = f"{_hidden_sibling_path(spark, path, 'earlier')}/{now:%Y%m%dT%H%M%S.%fZ}"
                _rename(spark, path, backup_path)
                rollback.callback(_rename, spark, backup_path, path)
            _rename(spark, staging_path, path)
            rollback.pop_all()
    except BaseException:
        _delete_folder(spark, staging_path)
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small text file without running a Spark job."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        fs, hadoop_path = _resolve_hadoop_path(spark, configured_dir)
        if not (current_dir or "").startswith(
            f"{fs.makeQualified(hadoop_path).toString()}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        temp_dir = tempfile.mkdtemp(prefix="gaugecast-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


class ScratchRegistry:
    """Tracks the directories of intermediate results created within one `scratch_scope`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: set[str] = set()
        self.kept: list[DataFrame] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """Retain the results `rows` depends on after the scope exits. Ownership passes to the parent scope, if any."""
        self.kept.append(rows)
        return rows

    def free_all_but(self, *required_dfs: DataFrame) -> None:
        """Delete this scope's intermediate results unless `required_dfs` or a kept DataFrame depends on them."""
        referenced_dirs = (
            {
                folder
                for df in (*required_dfs, *self.kept)
                for folder in _iter_source_folders(df)
            }
            if self.folders
            else set()
        )
        for folder in self.folders - referenced_dirs:
            _delete_folder(self.spark, folder)
        self.folders &= referenced_dirs


_current_scratch: ContextVar[ScratchRegistry | None] = ContextVar(
    "scratch", default=None
)


def _iter_source_folders(rows: DataFrame) -> Iterator[str]:
    """Yield the paths of the checkpoints and file-based tables that `rows` reads from."""
    for leaf in get_plan_leaves(rows):
        node_name = leaf.nodeName()
        if (
            node_name == "LogicalRDD"
            and (checkpoint := leaf.rdd().getCheckpointFile()).isDefined()
        ):
            yield checkpoint.get()
        elif (
            node_name == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            yield leaf.relation().location().rootPaths().mkString(",")


def _register_scratch(materialized_df: DataFrame) -> DataFrame:
    """Register the directory of a newly materialized DataFrame with the current scope, if any."""
    if scope := _current_scratch.get():
        scope.folders.update(list(_iter_source_folders(materialized_df)))
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchRegistry]:
    """Track intermediate results created in the block and delete those not kept on exit, even on failure."""
    parent_scope = _current_scratch.get()
    scope = ScratchRegistry(spark)
    token = _current_scratch.set(scope)
    try:
        yield scope
    finally:
        _current_scratch.reset(token)
        scope.free_all_but()
        if parent_scope:
            parent_scope.folders.update(scope.folders)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a `scratch_scope`, retaining only the intermediate results its output depends on.

    Also applies `limit_codegen_method_size` while the job runs, regardless of the session's settings.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark) as scope, limit_codegen_method_size(spark):
            return scope.keep(job(spark, *args, **kwargs))

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss.

    Upstream shuffle files are no longer needed and are removed immediately rather than at garbage collection.
    """
    get_app_checkpoint_dir(rows.sparkSession)
    # Use a separate query so that no other action can be using its shuffle files.
    isolated_df = rows.select("*")
    checkpointed_df = _register_scratch(isolated_df.checkpoint())
    isolated_df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect a bounded-size result as an Arrow table. Like `materialize`, removes shuffle files immediately."""
    isolated_df = rows.select("*")
    table = isolated_df.toArrow()
    isolated_df.rdd.cleanShuffleDependencies()
    return table


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if given, otherwise a unique path under the application's checkpoint directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_app_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize_parquet(
    rows: DataFrame, reader: SparkSession | None = None
) -> DataFrame:
    """Like `materialize`, but write Parquet for compression and downstream column pruning.

    The result is bound to the `reader` session, which defaults to the session of `rows`.
    """
    path = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(path)
    return _register_scratch(
        (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)
    )


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like `materialize_parquet`, but bucketed by `key` with one file per bucket.

    Windows partitioned by `key` and joins with identically bucketed tables then need no shuffle.
    Bucketed writes require the catalog, so the table is registered there temporarily.
    """
    spark = rows.sparkSession
    table_name = f"gaugecast_{uuid.uuid4().hex}"
    # Store the key under an alias. Otherwise it would be qualified with the table name, and Spark
    # would not recognise that a union of these tables preserves the bucketing.
    writer = (
        rows.repartition(buckets, key)
        .withColumnRenamed(key, "_key")
        .write.bucketBy(buckets, "_key")
    )
    writer.saveAsTable(table_name, format="parquet", path=resolve_output_dir(spark))
    try:
        return _register_scratch(spark.table(table_name).withColumnRenamed("_key", key))
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish `rows` as a Parquet table, replacing any previous version, and return the written table."""
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to `output_dir/<name>`, and return the written tables by name.

    Tables are written concurrently, and none is published unless all writes succeed.
    """
    spark = next(iter(tables.values())).sparkSession
    with ExitStack() as stack:
        staging_paths = [
            stack.enter_context(publishing(spark, f"{output_dir}/{name}"))
            for name in tables
        ]
        run_concurrently(
            spark,
            *[
                partial(df.write.parquet, staging_path)
                for df, staging_path in zip(tables.values(), staging_paths)
            ],
        )
    return {
        name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
        for name, df in tables.items()
    }


def compute_fingerprint(*tables: DataFrame, settings: object = None) -> str:
    """Compute a content hash of `tables` and `settings` that is independent of row order and partitioning.

    Resumable jobs key their saved progress by this hash, so they never resume from different inputs.
    """

    def hash_rows(table_index: int, rows: DataFrame) -> DataFrame:
        null_flags = F.array(*[F.isnull(name) for name in rows.columns])
        return rows.select(
            F.xxhash64(F.lit(table_index), null_flags, *rows.columns)
            .cast("decimal(28)")
            .alias("hash")
        )

    hashes_df = reduce(
        DataFrame.union,
        (hash_rows(*indexed_table) for indexed_table in enumerate(tables)),
    )
    totals = tuple(hashes_df.agg(F.count("*"), F.sum("hash")).first())
    return hashlib.sha256(repr((totals, settings)).encode()).hexdigest()[:16]
