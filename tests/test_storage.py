"""Tests for failure-safe writes, cleanup of intermediate results, and CSV reads from Hadoop file systems."""

import gzip
from itertools import permutations
from pathlib import Path
from urllib.parse import urlparse

import pandas as pd
import pytest
from helpers import day, make_panel
from pyspark.sql import functions as F

from gaugecast.__main__ import main
from gaugecast.operators.cleaning import has_any_measure
from gaugecast.plans import cleaning
from gaugecast.plans.inputs import read_panel
from gaugecast.session import run_concurrently
from gaugecast.sources import csv_files, storage
from gaugecast.sources.csv_files import read_csv_export, write_csv
from gaugecast.sources.storage import (
    materialize,
    scratch_scope,
    materialize_parquet,
    materialize_bucketed,
    write_table,
    write_tables,
)
from gaugecast.sources.tables import read_table


def read_folder_contents(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def make_failing_dataframe(spark):
    return spark.range(0, 100, numPartitions=4).where(
        F.assert_true(F.col("id") < 99, "broken run").isNull()
    )


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_failed_rerun_preserves_previous_output_and_leaves_no_partial_files(
    spark, tmp_path, write
):
    write(spark.range(5), f"{tmp_path}/export")
    contents_before = read_folder_contents(tmp_path)
    with pytest.raises(Exception, match="broken run"):
        write(make_failing_dataframe(spark).coalesce(1), f"{tmp_path}/export")
    assert read_folder_contents(tmp_path) == contents_before


def test_write_tables_overwrites_nothing_if_any_write_fails(spark, tmp_path):
    write_tables(str(tmp_path), one=spark.range(1), other=spark.range(2))
    with pytest.raises(Exception, match="broken run"):
        write_tables(
            str(tmp_path), one=spark.range(9), other=make_failing_dataframe(spark)
        )
    assert [len(pd.read_parquet(tmp_path / name)) for name in ("one", "other")] == [
        1,
        2,
    ]


def test_previous_output_is_backed_up_and_restored_if_publish_fails(
    spark, tmp_path, monkeypatch
):
    for num_rows in (1, 2):
        write_table(spark.range(num_rows), f"{tmp_path}/table")
    assert [
        len(pd.read_parquet(backup_path))
        for backup_path in tmp_path.glob(".table.earlier/*")
    ] == [1]
    original_rename = storage._rename

    def fail_staging_rename(spark, source, target):
        original_rename(
            spark, f"{source}-gone" if ".draft-" in source else source, target
        )

    monkeypatch.setattr(storage, "_rename", fail_staging_rename)
    with pytest.raises(Exception, match="gone"):
        write_table(spark.range(3), f"{tmp_path}/table")
    assert len(pd.read_parquet(tmp_path / "table")) == 2 and not list(
        tmp_path.glob(".table.draft-*")
    )


def test_csv_export_round_trips(spark, tmp_path):
    locations = [
        "",
        ' a, "b" ',
        "two\nlines",
        "carriage\r\nreturn\r",
        "back\\slash\\",
        "#",
        "null",
    ]
    df = make_panel(spark, **{location: [0.1 + 0.2, None] for location in locations})
    write_csv(df, f"{tmp_path}/rows")
    assert set(read_csv_export(spark, f"{tmp_path}/rows", df.schema).collect()) == set(
        df.collect()
    )


@pytest.fixture
def new_scratch(spark):
    """Return a function that counts scratch directories added to the checkpoint directory since the test began."""
    checkpoint_dir = Path(urlparse(storage.get_app_checkpoint_dir(spark)).path)
    initial_dirs = set(checkpoint_dir.iterdir())
    return lambda: len(set(checkpoint_dir.iterdir()) - initial_dirs)


def test_scope_deletes_unreferenced_data_and_passes_the_rest_to_parent_scope(
    spark, new_scratch, tmp_path
):
    unscoped_df = materialize_parquet(spark.range(1))
    with scratch_scope(spark):
        with scratch_scope(spark) as inner_scope:
            materialized_dfs = run_concurrently(
                spark,
                lambda: materialize_parquet(unscoped_df),
                lambda: materialize(unscoped_df),
            )
            materialized_dfs += [
                materialize_parquet(materialized_dfs[1]),
                materialize(materialized_dfs[0]),
                materialize_bucketed(unscoped_df, "id", 2),
            ]
            output_df = write_table(materialized_dfs[0], f"{tmp_path}/output")
            result_df = inner_scope.keep(
                materialized_dfs[2]
                .union(materialized_dfs[3])
                .join(materialized_dfs[4], "id")
            )
            assert new_scratch() == 6
        assert new_scratch() == 4 and result_df.count() == 2
    assert new_scratch() == 1 and unscoped_df.count() == output_df.count() == 1


def test_scope_cleans_up_previous_iterations_and_all_data_on_failure(
    spark, new_scratch
):
    with pytest.raises(KeyboardInterrupt), scratch_scope(spark) as scope:
        df = spark.range(1)
        for _ in range(3):
            df = materialize_parquet(df.selectExpr("id + 1 AS id"))
            scope.free_all_but(df)
        assert new_scratch() == 1 and df.collect() == [(3,)]
        raise KeyboardInterrupt
    assert new_scratch() == 0


def test_materialize_cleans_up_upstream_shuffles(spark):
    def get_shuffle_ids():
        return set(
            spark._jsc.env()
            .mapOutputTracker()
            .shuffleStatuses()
            .keys()
            .mkString(" ")
            .split()
        )

    df = spark.range(100).repartition(3, "id").groupBy(F.col("id") % 2).count()
    initial_shuffle_ids = get_shuffle_ids()
    materialized_df = materialize(df)
    assert get_shuffle_ids() <= initial_shuffle_ids
    assert (
        sorted(materialized_df.collect()) == sorted(df.collect()) == [(0, 50), (1, 50)]
    )


def test_job_retains_only_referenced_scratch_data_and_cli_retains_none(
    spark, odd_dir, new_scratch, tmp_path
):
    main(["clean_panel", "--input", odd_dir, "--output", str(tmp_path)])
    assert new_scratch() == 0
    cleaned_df = cleaning.clean_panel(spark, odd_dir, tmp_path)
    assert new_scratch() == 1 and cleaned_df.count() == len(
        pd.read_parquet(tmp_path / "result")
    )


def test_no_signal_count_is_unaffected_by_panel_recomputation(
    spark, odd_dir, tmp_path, monkeypatch
):
    panel_df = read_panel(spark, odd_dir)
    original_clean = cleaning.clean
    monkeypatch.setattr(
        cleaning, "clean", lambda df: original_clean(df.union(df).distinct())
    )
    cleaning.clean_panel(spark, odd_dir, tmp_path)
    assert (
        pd.read_parquet(tmp_path / "dropped_rows").no_signal[0]
        == panel_df.where(~has_any_measure(panel_df)).count()
        > 0
    )


def test_csv_query_plan_does_not_grow_with_distinct_headers(spark, tmp_path):
    csv_dir = tmp_path / "external_series.csv"
    plan_sizes = []
    csv_dir.mkdir()
    values = {"date": "2024-01-01", "oni": "1", "dmi": "2", "rh": "3", "aqi": "4"}
    for num_files, columns in enumerate(permutations(values), 1):
        (csv_dir / f"{num_files}.csv").write_text(
            f"{','.join(columns)}\n{','.join(map(values.get, columns))}\n"
        )
        if num_files in (1, 120):
            df = read_table(spark, tmp_path, "external_series")
            plan_sizes.append(len(df._jdf.queryExecution().analyzed().toString()))
            assert df.collect() == [(day(0), 1, 2, 3, 4)] * num_files
    assert plan_sizes[1] < 1.2 * plan_sizes[0]


def test_csv_on_hadoop_file_system_loads_without_second_scan(
    spark, tmp_path, monkeypatch
):
    csv_dir = tmp_path / "external_series.csv"
    num_lines = 100_000
    csv_dir.mkdir()
    for filename in ("large.csv", "larger.csv"):
        (csv_dir / filename).write_text("date,oni\n" + "2024-01-01,1\n" * num_lines)
    (csv_dir / "small.csv.gz").write_bytes(gzip.compress(b"oni,date\n2,2024-01-02\n"))
    num_lines_read = spark.sparkContext.accumulator(0)
    original_first_lines = csv_files._first_lines
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./in", tmp_path.as_uri()
    )

    def first_lines_spy(batches):
        return original_first_lines(
            num_lines_read.add(len(batch)) or batch for batch in batches
        )

    monkeypatch.setattr(csv_files, "_first_lines", first_lines_spy)
    rows = (
        read_table(spark, "viewfs://lake/in", "external_series")
        .groupBy("date", "oni")
        .count()
        .collect()
    )
    assert sorted(rows) == [(day(0), 1, 2 * num_lines), (day(1), 2, 1)]
    assert 0 < num_lines_read.value < num_lines / 20
