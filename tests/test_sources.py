from types import SimpleNamespace

import pandas as pd
import pytest
from helpers import day, to_sorted_pandas, make_panel, collect_series
from pyspark.sql import functions as F

from gaugecast.__main__ import main
from gaugecast.catalog import get_reference_sql
from gaugecast.plans.evaluation import actual_vs_predicted, forecast_log_export
from gaugecast.plans.inputs import read_panel
from gaugecast.schema import MEAN_TEMP, RAIN, SCHEMAS
from gaugecast.sources.csv_files import read_csv
from gaugecast.sources.storage import compute_fingerprint, get_app_checkpoint_dir
from gaugecast.sources.tables import read_table


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "external_series.csv").write_text(
        "RH,other,date,ONI\n80,x,2024-01-01,NA\ninf,y,2024-01-02, -1e0\n"
    )
    rows = read_table(spark, tmp_path, "external_series").collect()
    assert rows == [(day(0), None, None, 80, None), (day(1), -1, None, None, None)]


def test_each_csv_file_in_directory_uses_its_own_header(spark, tmp_path):
    csv_dir = tmp_path / "external_series.csv"
    csv_dir.mkdir()
    (csv_dir / "first one.csv").write_text("\ufeffdate,oni,dmi\r\n2024-01-01,1,2\r\n")
    (csv_dir / "second.csv").write_text('\n"dmi",oni,date,oni\n4,3,2024-01-02,x\n')
    (csv_dir / "empty.csv").write_text("")
    rows = (
        read_table(spark, tmp_path, "external_series")
        .select("date", "oni", "dmi")
        .collect()
    )
    assert sorted(rows) == [(day(0), 1, 2), (day(1), 3, 4)]


def test_deduplication_keeps_last_csv_row(spark, tmp_path):
    (tmp_path / "observations.csv").write_text(
        f"location,date,{RAIN}\nA,2024-01-01,5\nA,2024-01-01,3\n"
    )
    assert read_panel(spark, tmp_path).select(RAIN, MEAN_TEMP).collect() == [(3, None)]


@pytest.mark.parametrize("larger", ["001.csv", "002.csv"])
def test_deduplication_prefers_last_csv_file_regardless_of_size(
    spark, tmp_path, larger
):
    (tmp_path / "observations.csv").mkdir()
    for filename, rain in (("001.csv", 1), ("002.csv", 9)):
        padding = "B,2024-01-01,0\n" * 500 * (filename == larger)
        (tmp_path / "observations.csv" / filename).write_text(
            f"location,date,{RAIN}\n{padding}A,2024-01-01,{rain}\n"
        )
    assert collect_series(read_panel(spark, tmp_path), RAIN) == [9]


def test_csv_row_order_is_preserved_across_partitions(spark, tmp_path):
    lines = "".join(f"A,2024-01-01,{i}\n" for i in range(40_000))
    (tmp_path / "observations.csv").write_text(f"location,date,{RAIN}\n{lines}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2**18)
    reports_df = read_table(session, tmp_path, "observations").select(
        "report_id", RAIN, F.spark_partition_id()
    )
    reports_pdf = to_sorted_pandas(reports_df)
    assert reports_pdf.iloc[:, 2].nunique() == 3 and reports_pdf[RAIN].tolist() == list(
        range(40_000)
    )


def test_csv_supports_multiline_remarks(spark, tmp_path):
    lines = ['1,A,2024-01-01,5,"gauge\nblocked, ""again"""', "2,A,2024-01-02,3,"]
    (tmp_path / "observations.csv").write_text(
        "\n".join([f"report_id,location,date,{RAIN},remark", *lines])
    )
    assert collect_series(read_table(spark, tmp_path, "observations"), "remark") == [
        'gauge\nblocked, "again"',
        None,
    ]


# The malformed rows are synthetic test data.
@pytest.mark.parametrize("line", ["2024-01-01", '2024-01-01,"A,B",1,2'])
def test_csv_row_with_wrong_field_count_raises(spark, tmp_path, line):
    (tmp_path / "truth.csv").write_text(f"date,location,{RAIN}\n{line}\n")
    with pytest.raises(Exception, match="more or fewer fields"):
        read_csv(spark, f"{tmp_path}/truth.csv", SCHEMAS["ground_truth"]).select(
            "date"
        ).collect()


# The malformed rows are synthetic test data.
@pytest.mark.parametrize(
    "line",
    ["2024-02-30,A,1", "01/02/2024,A,1", "2024-01,A,1", ",A,1", "2024-01-01,A,wet"],
)
def test_csv_value_with_invalid_type_raises(spark, tmp_path, line):
    (tmp_path / "truth.csv").write_text(f"date,location,{RAIN}\n{line}\n")
    with pytest.raises(Exception, match="holds text that is not a"):
        read_csv(spark, f"{tmp_path}/truth.csv", SCHEMAS["ground_truth"]).collect()


def test_error_names_missing_table_or_key_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ground_truth"):
        read_table(spark, tmp_path, "ground_truth")
    (tmp_path / "ground_truth.csv").write_text("location\nA\n")
    with pytest.raises(ValueError, match="no column date"):
        read_table(spark, tmp_path, "ground_truth")


def test_directory_not_written_by_a_job_is_never_overwritten(
    spark, small_dir, tmp_path
):
    notes_path = tmp_path / "forecast" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep")
    with pytest.raises(FileExistsError):
        forecast_log_export(spark, small_dir, tmp_path)
    assert notes_path.read_text() == "keep"


def test_fingerprint_depends_on_content_but_not_partitioning(spark):
    panel_df = make_panel(spark, A=[1, 2], B=[3])
    assert compute_fingerprint(panel_df) == compute_fingerprint(panel_df.repartition(3))
    other_fingerprints = [
        compute_fingerprint(make_panel(spark, A=[1, 2], B=[4])),
        compute_fingerprint(panel_df, settings=1),
        compute_fingerprint(panel_df, panel_df),
    ]
    assert len({compute_fingerprint(panel_df), *other_fingerprints}) == 4


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_app_checkpoint_dir(spark)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(cluster_session)


def test_cli_runs_job_with_arguments(spark, small_dir, tmp_path):
    main(
        [
            "rain_histogram",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--set",
            "bins=7",
        ]
    )
    assert len(pd.read_parquet(tmp_path / "result")) == 7
    main(
        [
            "training_split",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert (
        list((tmp_path / "result").glob("*.csv"))
        and (tmp_path / "validation_labels").is_dir()
    )
    with pytest.raises(SystemExit):
        main(
            [
                "rain_histogram",
                "--input",
                small_dir,
                "--output",
                str(tmp_path),
                "--set",
                "size=7",
            ]
        )
