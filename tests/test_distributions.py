import numpy as np
import pandas as pd
import pytest
from helpers import to_sorted_pandas, make_panel
from pyspark.sql import functions as F

from gaugecast.operators import distributions
from gaugecast.operators.distributions import QUARTILES, value_counts
from gaugecast.operators.ordering import with_global_row_number
from gaugecast.operators.weights import TAIL_QUANTILES
from gaugecast.plans import exploration
from gaugecast.plans.inputs import read_rain_panel
from gaugecast.schema import MEASURE_COLUMNS, RAIN
from gaugecast.sources.tables import read_table


def make_value_counts(spark, values):
    return value_counts(make_panel(spark, A=list(values)), [RAIN])


def test_global_row_numbers_are_contiguous_across_range_partitions(spark, many_ranges):
    ranked = to_sorted_pandas(
        with_global_row_number(spark.range(1000), [F.desc("id")], "rank")
    )
    assert ranked["rank"].tolist() == list(range(1000, 0, -1))


def test_summary_stats_are_exact_across_range_partitions_with_skewed_data(
    spark, many_ranges
):
    values = [*np.random.default_rng(6).exponential(size=2000), *[0.0] * 1500, None]
    stats = distributions.compute_summary_stats(
        make_value_counts(spark, values), {"a": 0, "b": 0.4287, "c": 0.999, "d": 1}
    ).first()
    series = pd.Series(values, dtype=float)
    quantiles = series.quantile([0, 0.4287, 0.999, 1])
    expected = [
        3501,
        3500,
        100 / 3501,
        series.mean(),
        series.std(),
        0,
        *quantiles,
        series.max(),
    ]
    assert stats[1:] == pytest.approx(expected, rel=1e-12)


def test_constant_column(spark):
    counts = make_value_counts(spark, [0.1] * 3)
    histogram = to_sorted_pandas(distributions.compute_histogram(counts, 2))
    assert histogram.n_values.sum() == 3 and (
        histogram.lower_edge[0],
        histogram.upper_edge[1],
    ) == (-0.4, 0.6)
    assert distributions.compute_summary_stats(counts).first().std_value == 0
    assert distributions.compute_kde(counts).isEmpty()


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    stats = distributions.compute_boxplot_stats(
        make_value_counts(spark, [-9, 0.1, 0.1, 0.2, 0.2, 0.2, 0.3, 0.6, 0.7])
    ).first()
    assert (
        stats.whisker_low,
        stats.whisker_high,
        stats.n_low_outliers,
        stats.n_high_outliers,
    ) == (0.1, 0.6, 1, 1)


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0],
        [*np.random.default_rng(7).exponential(9, 5000), *[0.0] * 5000],
        [*np.random.default_rng(8).normal(5, 1e-6, 9000), 5.01],
    ],
    ids=["two values", "long tail", "far outlier"],
)
def test_kde_matches_exact_gaussian_kernel_sum(spark, values):
    curve = to_sorted_pandas(
        distributions.compute_kde(make_value_counts(spark, values))
    )
    values = np.array(values)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min(), values.max(), 200)
    density = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(
        curve[["x", "bandwidth"]], np.column_stack([x, [bandwidth] * 200]), rtol=1e-9
    )
    np.testing.assert_allclose(curve.density, density, rtol=1e-3, atol=1e-12)


def assert_near_rank(values, estimate, probability, relative_error):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


@pytest.fixture(params=["large", "odd"])
def sketched_dir(request, table_root, odd_dir):
    return odd_dir if request.param == "odd" else str(table_root / "sf0.1")


def test_approx_column_profile_is_within_error_bounds(spark, sketched_dir):
    reports = to_sorted_pandas(
        read_table(spark, sketched_dir, "observations").select(*MEASURE_COLUMNS)
    )
    profile = exploration.approx_column_profile(spark, sketched_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(MEASURE_COLUMNS)
    for row in profile:
        values = reports[row.column_name].dropna()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for name, probability in QUARTILES.items():
            assert_near_rank(values, row[name], probability, 0.001)


def test_approx_monthly_quantiles_are_within_error_bounds(spark, sketched_dir):
    rain = to_sorted_pandas(
        read_rain_panel(spark, sketched_dir).select(
            F.month("date").alias("month"), RAIN
        )
    ).dropna()
    monthly_quantiles = exploration.approx_monthly_quantiles(
        spark, sketched_dir
    ).collect()
    assert sorted(row.month for row in monthly_quantiles) == sorted(rain.month.unique())
    for row in monthly_quantiles:
        values = rain[RAIN][rain.month == row.month]
        assert (row.n_values, row.max_value) == (len(values), values.max())
        for name, probability in TAIL_QUANTILES.items():
            assert_near_rank(values, row[name], probability, 0.0002)


def test_profile_report_writes_every_table(spark, small_dir, tmp_path):
    exploration.profile_report(spark, small_dir, tmp_path)
    row_counts = {
        table_dir.name: len(pd.read_parquet(table_dir))
        for table_dir in tmp_path.iterdir()
        if table_dir.is_dir()
    }
    expected_counts = {
        "profile": 17,
        "panel_overview": 2,
        "column_types": 26,
        "first_rows_of_observations": 5,
        "first_rows_of_future_observations": 5,
        "rain_histogram": 50,
        "rain_density_curve": 200,
        "rain_box_summary": 1,
    }
    assert expected_counts.items() <= row_counts.items() and all(row_counts.values())
    assert row_counts.keys() - expected_counts.keys() == {
        "yearly_availability",
        "monthly_climatology",
        "top_station_monthly_totals",
    }
    for name in exploration.REPORT_TABLES:
        sort_columns = ["date", "location", "report_id"]
        preview = pd.read_parquet(tmp_path / f"first_rows_of_{name}")
        expected = (
            pd.read_parquet(f"{small_dir}/{name}.parquet")
            .sort_values(sort_columns, ignore_index=True)
            .head(5)
        )
        pd.testing.assert_frame_equal(
            preview, expected[preview.columns].replace([np.inf, -np.inf], np.nan)
        )
