"""Readers that load the input tables using their declared schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from gaugecast.functions.numeric import finite_or_null
from gaugecast.schema import SCHEMAS, PanelSpec, get_double_columns
from gaugecast.sources.csv_files import read_csv
from gaugecast.sources.partitioned import Layout
from gaugecast.sources.storage import exists, is_folder

# Session config key that maps declared column names to source names, e.g. "location=sensor,date=day".
COLUMN_NAMES_SETTING = "spark.gaugecast.columns"

FOLDER_LAYOUT = Layout("month", buckets=4)
FILE_LAYOUT = Layout("year")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing value that operators recognize."""
    return df.withColumns(
        {name: finite_or_null(F.col(name)) for name in get_double_columns(df)}
    )


def resolve_table_path(spark: SparkSession, input_dir: str, table_name: str) -> str:
    """Return the path of a table's file or directory: `<table_name>.parquet`, falling back to `<table_name>.csv`."""
    for path in (f"{input_dir}/{table_name}.parquet", f"{input_dir}/{table_name}.csv"):
        if exists(spark, path):
            return path
    raise FileNotFoundError(
        f"{input_dir} holds neither {table_name}.parquet nor {table_name}.csv."
    )


def get_source_column_mapping(spark: SparkSession) -> dict[str, str]:
    """Parse the mapping from declared column names to source column names out of the session config."""
    pairs = (
        pair.partition("=")
        for pair in spark.conf.get(COLUMN_NAMES_SETTING, "").split(",")
        if pair.strip()
    )
    return {
        declared_name.strip(): source_name.strip()
        for declared_name, _, source_name in pairs
    }


def read_parquet(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    table_name: str,
    column_mapping: Mapping[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Read the given declared `columns` from Parquet, resolving their source names through `column_mapping`."""
    fields = [
        StructField(
            column_mapping.get(column, column), SCHEMAS[table_name][column].dataType
        )
        for column in columns
    ]
    return nullify_non_finite(
        reader.schema(StructType(fields)).parquet(path).toDF(*columns)
    )


def read_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an input table using its declared schema, replacing non-finite numbers with null.

    `column_mapping` maps declared column names to source names, e.g. {"location": "sensor"}. It defaults
    to the session's COLUMN_NAMES_SETTING, so every job can read any panel keyed by entity and date.
    """
    path = resolve_table_path(spark, input_dir, table_name)
    column_mapping = (
        get_source_column_mapping(spark) if column_mapping is None else column_mapping
    )
    if path.endswith(".parquet"):
        return read_parquet(
            spark.read, path, table_name, column_mapping, SCHEMAS[table_name].names
        )
    return read_csv(spark, path, SCHEMAS[table_name], column_mapping)


def read_records(
    spark: SparkSession, input_dir: str, table_name: str, spec: PanelSpec
) -> DataFrame:
    """Read a user-supplied table with the columns in `spec`. For CSV, the entity and date are read as strings."""
    path = resolve_table_path(spark, input_dir, table_name)
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    # Use positional aliases so the column-specific rules for the weather tables do not apply.
    column_mapping = {
        f"_{index}": column for index, column in enumerate([*spec.key, *spec.values])
    }
    schema = StructType(
        [
            StructField(
                alias,
                StringType() if column_mapping[alias] in spec.key else DoubleType(),
            )
            for alias in column_mapping
        ]
    )
    return read_csv(spark, path, schema, column_mapping, required=schema.names).toDF(
        *column_mapping.values()
    )


def get_source_dtypes(
    spark: SparkSession, input_dir: str, table_name: str
) -> list[tuple[str, str]]:
    """Return the actual column names and types of a table's source files."""
    path = resolve_table_path(spark, input_dir, table_name)
    return (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    ).dtypes


def choose_partition_layout(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    grain: str | None = None,
    buckets: int | None = None,
) -> Layout:
    """Choose the partition layout for data derived from a table. `grain` and `buckets` override the defaults.

    A directory can grow without limit, so it is partitioned by month and bucketed by station. For a
    single input file, that layout would only produce many small files.
    """
    default_layout = (
        FOLDER_LAYOUT
        if is_folder(spark, resolve_table_path(spark, input_dir, table_name))
        else FILE_LAYOUT
    )
    return Layout(grain or default_layout.grain, buckets or default_layout.buckets)
