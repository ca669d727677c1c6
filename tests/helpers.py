"""Helpers for building small test inputs and comparing results regardless of row order."""

import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugecast.schema import RAIN, SCHEMAS
from gaugecast.session import create_small_dataframe
from gaugecast.sources.storage import scratch_scope

START_DATE = datetime.date(2024, 1, 1)

_LINEITEM_BASE_SCHEMA = StructType().add("l_suppkey", "long").add("l_shipdate", "date")
TABLE_SCHEMAS = SCHEMAS | {
    "lineitem": _LINEITEM_BASE_SCHEMA.add("l_quantity", "double").add(
        "l_extendedprice", "double"
    )
}


def day(offset: int) -> datetime.date:
    return START_DATE + datetime.timedelta(days=int(offset))


def make_panel(spark, column: str = RAIN, **series) -> DataFrame:
    """Build a panel from one series per station, given as a list of daily values or a dict keyed by day offset."""
    rows = [
        (location, day(offset), None if value is None else float(value))
        for location, values in series.items()
        for offset, value in (
            values.items() if isinstance(values, dict) else enumerate(values)
        )
    ]
    return create_small_dataframe(
        spark, rows, f"location string, date date, {column} double"
    )


def collect_series(df: DataFrame, column: str, location: str = "A") -> list:
    """Collect one station's values in date order."""
    return [
        row[column]
        for row in sorted(
            df.where(df.location == location).collect(), key=lambda row: row.date
        )
    ]


def write_input(input_dir: Path, table_name: str, rows, part: str | None = None) -> str:
    """Write dict rows as a Parquet input table, or as a part file in the table's directory if `part` is given."""
    path = (
        input_dir / f"{table_name}.parquet"
        if part is None
        else input_dir / f"{table_name}.parquet" / f"{part}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )
    return str(input_dir)


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in an input directory."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(input_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def run_with_leak_check(job, spark, input_dir: str) -> pa.Table:
    """Run a job and return its result, asserting that it left only scratch data that the result depends on."""
    with scratch_scope(spark) as scope:
        result_df = job(spark, input_dir)
        folders_before_cleanup = set(scope.folders)
        scope.free_all_but(result_df)
        assert (
            scope.folders == folders_before_cleanup
        ), "The job left spent intermediate results behind."
        return result_df.toArrow()


def to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas, sorting by all columns with the floating-point ones last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match. Doubles may differ by `tolerance`, but null does not equal NaN."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual_pdf = to_sorted_pandas(actual)
    expected_pdf = to_sorted_pandas(expected)
    for field in actual.schema:
        assert (
            actual[field.name].null_count == expected[field.name].null_count
        ), field.name
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_pdf[field.name],
                expected_pdf[field.name],
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_pdf[field.name].equals(expected_pdf[field.name]), field.name


def rmse(predicted, observed) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(observed)) ** 2)))
