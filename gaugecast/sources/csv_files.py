"""Read and write CSV files and directories with header rows."""

import csv
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from gaugecast.functions.numeric import finite_or_null
from gaugecast.functions.text import NULL_MARKERS, parse_iso_date
from gaugecast.operators.ordering import with_running_totals
from gaugecast.schema import FREE_TEXT_COLUMNS, STATION_DAY_KEY
from gaugecast.session import estimate_input_bytes, create_small_dataframe
from gaugecast.sources.storage import publishing, materialize_parquet

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The fastest gzip level already compresses numeric text well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# A generated report ID stores the line's index within its task in the low bits, and the index of the byte
# chunk ("stretch") where its split starts in the high bits. Chunks are numbered across all files in path order.
_CHUNK_BYTES = 2**18
_LINE_BITS = 33

# A file listing larger than this (about half a million files) uses a shuffle join instead of a broadcast.
_BROADCAST_LISTING_BYTES = 8 * 2**20

# In the header scan, files up to this size share a task. A larger file gets its own, which stops at the first line.
_SMALL_FILE_BYTES = 2**19
_HEADER_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": str(_SMALL_FILE_BYTES),
    "spark.sql.files.openCostInBytes": str(_SMALL_FILE_BYTES // 64),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
}


def save_csv(rows: DataFrame, output_path: str, compressed: bool = True) -> None:
    """Write CSV files with headers to a new directory, as `.csv.gz` if `compressed`.

    If `rows` is sorted, the order is preserved within each file and across files in filename order.
    """
    rows.write.options(**(_GZIP_OPTIONS if compressed else {})).csv(
        output_path, lineSep="\n", **_CSV_OPTIONS
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Publish `rows` as uncompressed CSV using `save_csv`, replacing any previous export."""
    with publishing(rows.sparkSession, path) as staging_path:
        save_csv(rows, staging_path, compressed=False)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read station rows written by `save_csv`. Columns or types that do not match `schema` fail the job."""
    df = spark.read.csv(
        path,
        schema,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep="\n",
        **_CSV_OPTIONS,
    )
    return df.fillna("", "location")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    names: Mapping[str, str] | None = None,
    multiline: bool | None = None,
    ids_above: int = 0,
    required: Sequence[str] = STATION_DAY_KEY,
) -> DataFrame:
    """Read CSV files into `schema`, matching each file's columns by name regardless of case and order.

    `names` maps `schema` columns to their header names. Unknown columns are ignored and missing
    ones are null, but `required` columns must be present. Non-finite numbers load as null, and values
    that cannot be parsed as the column type fail the job. `multiline` allows line breaks inside quoted
    fields, at the cost of one task per file; it is enabled by default if any header has a free-text or
    unknown column. Reports without a `report_id` are assigned one greater than `ids_above`. Generated
    IDs increase by file path and then by line, so later reports supersede earlier ones.
    """
    source_names = {
        name: (names or {}).get(name, name).lower() for name in schema.names
    }
    files_df = _read_file_headers(spark, path)
    header = F.col("header")
    required_names = F.lit(
        [source_names[name] for name in required if name in source_names]
    ).cast("array<string>")
    structured_names = F.lit(
        [
            source_name
            for name, source_name in source_names.items()
            if name not in FREE_TEXT_COLUMNS
        ]
    )
    missing_names = F.array_except(required_names, header)
    width, has_free_text, invalid_file = files_df.agg(
        F.max(F.size(header)),
        F.max(F.size(F.array_except(header, structured_names)) > 0),
        F.min(
            F.when(
                F.size(missing_names) > 0,
                F.struct("path", missing_names.alias("lacking")),
            )
        ),
    ).first()
    if invalid_file:
        raise ValueError(
            f"{invalid_file.path} has no column {' or '.join(invalid_file.lacking)}."
        )
    if width is None:
        return create_small_dataframe(spark, [], schema)

    has_report_id = "report_id" in schema.names
    field_indices = F.array(
        *[
            F.array_position(header, source_name).cast("int") - 1
            for source_name in source_names.values()
        ]
    )
    metadata_cols = [
        "file",
        field_indices.alias("places"),
        F.size(header).alias("width"),
    ]
    if has_report_id:
        first_chunk = (
            F.col("stretches_so_far")
            - F.col("stretches")
            + (ids_above >> _LINE_BITS)
            + 1
        ).alias("first_stretch")
        metadata_df = materialize_parquet(
            with_running_totals(files_df, ["path"], ["stretches"]).select(
                *metadata_cols, first_chunk
            )
        )
    else:
        metadata_df = files_df.select(*metadata_cols)
    if estimate_input_bytes(metadata_df) <= _BROADCAST_LISTING_BYTES:
        metadata_df = F.broadcast(metadata_df)
    lines_df = _read_raw_lines(
        spark, path, width, has_free_text if multiline is None else multiline
    ).join(metadata_df, "file")

    raw_fields = F.array(*[f"_c{i}" for i in range(width)])
    # Project each step as a separate column, or Spark would re-evaluate it in every branch that uses it.
    text_cols = {
        f"_text{i}": _trim_field(F.get("_fields", F.col("places")[i]), field)
        for i, field in enumerate(schema)
    }
    parsed_cols = {
        f"_value{i}": _parse_field(F.col(f"_text{i}"), field)
        for i, field in enumerate(schema)
    }
    lines_df = (
        lines_df.withColumn("_fields", raw_fields)
        .withColumns(text_cols)
        .withColumns(parsed_cols)
    )
    output_cols = {
        field.name: (
            finite_or_null(F.col(parsed_name))
            if isinstance(field.dataType, DoubleType)
            else F.col(parsed_name)
        )
        for parsed_name, field in zip(parsed_cols, schema)
    }
    if has_report_id:
        generated_id = F.shiftleft(
            F.col("first_stretch") + F.col("stretch"), _LINE_BITS
        ) + F.col("line")
        output_cols["report_id"] = F.coalesce(output_cols["report_id"], generated_id)
    field_count_matches = F.col("n_fields") == F.col("width")
    field_count_error = F.raise_error(
        F.concat_ws(
            " ", F.lit("A line has more or fewer fields than its header:"), "odd_line"
        )
    )
    validated_df = lines_df.where(
        F.when(field_count_matches, True).otherwise(field_count_error)
    )
    return validated_df.select(
        [column.alias(name) for name, column in output_cols.items()]
    )


def _first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the first row of each file in a partition, with `header` parsed into lowercase column names."""
    last_path = None
    for batch in batches:
        for path in batch["path"].unique():
            if path != last_path:
                first_row, last_path = (
                    batch.slice(batch["path"].index(path).as_py(), 1),
                    path,
                )
                names = [
                    name.lower()
                    for name in next(csv.reader(first_row["header"].to_pylist()))
                ]
                yield first_row.drop_columns("header").append_column(
                    "header", pa.array([names])
                )
                if first_row["length"][0].as_py() > _SMALL_FILE_BYTES:
                    return


def _read_file_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return a materialized listing of the files that have a header, including the parsed header.

    Executors open the files with Spark's reader, so any file system and compression codec is supported,
    and read only the start of each file. The scan runs in a separate session to isolate its settings.
    """
    scan_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _HEADER_SCAN_SETTINGS
    ).items() - scan_session.conf.getAll.items():
        # Application-level settings cannot be set per session and already apply to it.
        with suppress(AnalysisException):
            scan_session.conf.set(name, value)
    # With quoting and delimiting disabled, each record is one line. `multiLine` prevents file splitting.
    lines_df = scan_session.read.csv(
        path, "header string", sep="\x1f", quote="", multiLine=True
    )
    metadata_cols = [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("length"),
    ]
    header = F.ltrim(F.col("header"), F.lit("\ufeff"))
    lines_df = lines_df.where(header.rlike(r"\S")).select(
        *metadata_cols, header.alias("header")
    )
    files_df = lines_df.mapInArrow(
        _first_lines, "path string, length long, header array<string>"
    ).select(
        "path",
        F.xxhash64("path").alias("file"),
        F.ceil(F.col("length") / _CHUNK_BYTES).alias("stretches"),
        "header",
    )
    return materialize_parquet(files_df, reader=spark)


def _read_raw_lines(
    spark: SparkSession, path: str | list[str], width: int, multiline: bool
) -> DataFrame:
    """Read all files in one scan, returning each line's positional fields, field count and source position."""
    raw_schema = StructType(
        [
            StructField(name, StringType())
            for name in [*(f"_c{i}" for i in range(width)), "odd_line"]
        ]
    )
    reader = spark.read.option("columnPruning", False)
    lines_df = reader.csv(
        path,
        raw_schema,
        multiLine=multiline,
        columnNameOfCorruptRecord="odd_line",
        **_CSV_OPTIONS,
    )
    delimiter_count = F.regexp_count(
        F.regexp_replace("odd_line", '"[^"]*"', ""), F.lit(",")
    )
    return lines_df.select(
        "*",
        F.coalesce(delimiter_count + 1, F.lit(width)).alias("n_fields"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.floor(F.col("_metadata.file_block_start") / _CHUNK_BYTES).alias("stretch"),
        (F.monotonically_increasing_id() % 2**_LINE_BITS).alias("line"),
    )


def _trim_field(text: Column, field: StructField) -> Column:
    return (
        text
        if isinstance(field.dataType, StringType | ArrayType)
        else F.trim(F.coalesce(text, F.lit("")))
    )


def _parse_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.coalesce(text, F.lit("")) if field.name in STATION_DAY_KEY else text
    if isinstance(field.dataType, ArrayType):
        return F.from_json(text, field.dataType, {"mode": "FAILFAST"})
    error_prefix = f"Column {field.name} holds text that is not a {field.dataType.simpleString()}: "
    parse_error = F.raise_error(F.concat(F.lit(error_prefix), text))
    if isinstance(field.dataType, DateType):
        return F.coalesce(parse_iso_date(text), parse_error)
    return F.when(
        ~text.isin(*NULL_MARKERS),
        F.coalesce(text.try_cast(field.dataType), parse_error),
    )
