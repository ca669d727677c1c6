import datetime

import numpy as np
import pandas as pd
import pytest
from helpers import day, to_sorted_pandas, make_panel, collect_series
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugecast.models.imputation import MedianImputer
from gaugecast.operators.cleaning import clean, interpolate
from gaugecast.operators.panel import (
    union_by_name,
    filter_by_stations,
    validate_unique_key,
)
from gaugecast.plans.cleaning import clean_panel, gap_repair
from gaugecast.schema import (
    STATION_DAY_KEY,
    MEAN_TEMP,
    MEAN_WIND,
    RAIN,
    WEATHER_COLUMNS,
)

NULL = None


def test_interpolation_fills_start_of_gap_using_slope_of_full_gap(spark):
    panel = make_panel(
        spark,
        MEAN_TEMP,
        A=[NULL, 10, NULL, NULL, NULL, NULL, NULL, 22, NULL, NULL, NULL, NULL],
    )
    assert collect_series(interpolate(panel, [MEAN_TEMP]), MEAN_TEMP) == [
        NULL,
        10,
        12,
        14,
        16,
        NULL,
        NULL,
        22,
        22,
        22,
        22,
        NULL,
    ]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.floats(-50, 50), min_size=1, max_size=20),
        min_size=5,
        max_size=10,
    )
)
def test_interpolation_matches_pandas(spark, station_series):
    panel = make_panel(
        spark, MEAN_TEMP, **{f"S{i}": values for i, values in enumerate(station_series)}
    )
    expected = np.concatenate(
        [
            pd.Series(values, dtype=float).interpolate(limit=3)
            for values in station_series
        ]
    )
    np.testing.assert_allclose(
        to_sorted_pandas(interpolate(panel, [MEAN_TEMP]))[MEAN_TEMP],
        expected,
        atol=1e-9,
    )


def test_each_imputation_stage_uses_output_of_previous_stages(spark):
    temperatures = make_panel(spark, MEAN_TEMP, A={0: 10, 5: 20})
    cleaned = clean(union_by_name(temperatures, make_panel(spark, B=[3, NULL])))
    month_mean = (10 + 12 + 14 + 16 + 20) / 5
    assert collect_series(cleaned, MEAN_TEMP) == pytest.approx(
        [10, 12, 14, 16, month_mean, 20]
    )
    assert collect_series(cleaned, MEAN_TEMP, "B") == pytest.approx([month_mean])
    assert collect_series(cleaned, RAIN) == [NULL] * 6


def test_cleaning_future_observations_omits_rain_and_logs_dropped_rows(
    spark, weather_dir, caplog
):
    with caplog.at_level("INFO", "gaugecast"):
        cleaned = to_sorted_pandas(
            clean_panel(spark, weather_dir, table="future_observations")
        )
    assert list(cleaned) == ["date", "location", *WEATHER_COLUMNS]
    assert cleaned.notna().all(axis=None)
    assert "Dropped 1 station-days" in caplog.text


def test_gap_repair_writes_repaired_panel_and_stations_by_descending_gap_count(
    spark, odd_dir, tmp_path
):
    audit = to_sorted_pandas(gap_repair(spark, odd_dir, tmp_path))
    assert (
        len(pd.read_parquet(tmp_path / "repaired_panel"))
        == (audit.days_observed + audit.days_added).sum()
    )
    gap_counts = pd.read_parquet(tmp_path / "stations_with_gaps").num_gaps.tolist()
    assert gap_counts == sorted(audit.num_gaps[audit.num_gaps > 0], reverse=True)


def test_imputer_falls_back_from_station_median_to_global_median(spark):
    history = make_panel(spark, MEAN_TEMP, A=[1, 3, NULL], B=[10], C=[NULL])
    imputed = (
        MedianImputer()
        .fit(history)
        .transform(union_by_name(history, make_panel(spark, MEAN_TEMP, D=[NULL])))
    )
    assert to_sorted_pandas(imputed)[MEAN_TEMP].tolist() == [1, 3, 2, 10, 3, 3]


def test_strict_imputer_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match=MEAN_WIND):
        MedianImputer([MEAN_TEMP, MEAN_WIND], strict=True).fit(
            make_panel(spark, MEAN_TEMP, A=[1])
        )


def test_filter_by_stations_with_optional_date(spark):
    panel = make_panel(spark, A=[1, 2], B=[3, 4], AB=[5, 6])
    assert to_sorted_pandas(filter_by_stations(panel, "AB"))[RAIN].tolist() == [5, 6]
    assert to_sorted_pandas(
        filter_by_stations(panel, {"A", "B"}, datetime.date(2024, 1, 2))
    )[RAIN].tolist() == [2, 4]
    assert filter_by_stations(panel, "a", "2024-01-01").isEmpty()


def test_duplicate_keys_are_rejected(spark):
    panel = make_panel(spark, A=[1], B=[2])
    validate_unique_key(panel, STATION_DAY_KEY)
    with pytest.raises(ValueError, match="More than one row"):
        validate_unique_key(panel, ["date"])
