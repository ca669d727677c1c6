"""Compare job outputs with pandas reference results on data containing ties, nulls, gaps and duplicates."""

import datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from helpers import to_sorted_pandas, write_input

from gaugecast.catalog import JOBS
from gaugecast.schema import (
    STATION_DAY_KEY,
    LABEL,
    MEASURE_COLUMNS,
    RAIN,
    TEMP_AND_WIND_COLUMNS,
)

pytestmark = pytest.mark.filterwarnings("ignore::RuntimeWarning")

YEARS_BY_STATION = {
    "Ash": (2016, 2017, 2018, 2020, 2021),
    "ash": (2016, 2020),
    "Birch": (2016, 2017, 2018, 2020, 2021),
    "Dry": (2017, 2018, 2021),
    "Érable": (2018, 2020, 2021),
    "Once": (2020,),
}
CLIMATE_INDICES = ("oni", "dmi", "rh", "aqi")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic tables, using whole numbers so that ties are common. No station has data for 2019 or any June."""
    rng = np.random.default_rng(5)
    folder = tmp_path_factory.mktemp("pandas")
    regional_rain = np.round(rng.exponential(6, 3000)) * (rng.random(3000) < 0.5)

    def maybe_missing(value):
        return rng.choice([value, None, np.nan], p=[0.7, 0.25, 0.05])

    reports = []
    for name, years in YEARS_BY_STATION.items():
        for date in pd.date_range("2016-01-01", "2021-12-31").date:
            if date.year in years and date.month != 6 and rng.random() < 0.4:
                row = {
                    measure: maybe_missing(float(rng.integers(20, 30)))
                    for measure in MEASURE_COLUMNS
                    if name != "Once"
                }
                rain = (
                    0.0
                    if name == "Dry"
                    else regional_rain[date.toordinal() % 3000] * rng.integers(1, 3)
                )
                reports.append(
                    {"location": name, "date": date, **row, RAIN: maybe_missing(rain)}
                )
    reports += [row | {RAIN: maybe_missing(row[RAIN])} for row in reports[::9]]
    delays = (
        datetime.timedelta(hours=int(hours))
        for hours in rng.integers(-9, 99, len(reports))
    )
    reports = [
        row | {"report_id": i, "received_at": pd.Timestamp(row["date"]) + next(delays)}
        for i, row in enumerate(reports)
    ]
    keys = [{"location": row["location"], "date": row["date"]} for row in reports]
    score_columns = ("pred_a", "pred_b", "pred_ens", LABEL)
    log = [
        {
            "forecast_id": i,
            **key,
            **{
                name: maybe_missing(rng.choice([-1.0, 0, 4, 10, 30, 101]))
                for name in score_columns
            },
        }
        for i, key in enumerate(
            keys[::3] + keys[::12] + [keys[0] | {"location": "Unknown"}]
        )
    ]
    truth = [
        key | {"location": key["location"].upper(), RAIN: maybe_missing(rng.random())}
        for key in keys[::2] * 2
    ]
    for name, rows in {
        "observations": reports + reports[::14],
        "forecast_log": log,
        "ground_truth": truth,
    }.items():
        write_input(folder, name, rows)
    dates = pd.date_range("2017-01-01", "2022-12-31", freq="2D").date
    climate = [
        {
            "date": date,
            **{
                name: maybe_missing(float(rng.integers(-3, 4)))
                for name in CLIMATE_INDICES
            },
        }
        for date in dates
    ]
    write_input(folder, "external_series", climate)
    write_input(folder, "future_observations", [])
    return folder


@pytest.fixture(scope="module")
def reports(folder):
    return pd.read_parquet(folder / "observations.parquet")


@pytest.fixture(scope="module")
def log(folder):
    return pd.read_parquet(folder / "forecast_log.parquet")


@pytest.fixture(scope="module")
def panel(reports):
    latest = (
        reports.sort_values("report_id")
        .drop_duplicates(STATION_DAY_KEY, keep="last")
        .sort_values(STATION_DAY_KEY)
    )
    return (
        latest[[*STATION_DAY_KEY, *MEASURE_COLUMNS]]
        .assign(day=pd.to_datetime(latest.date))
        .reset_index(drop=True)
    )


@pytest.fixture(scope="module")
def check(spark, folder):
    def assert_job_output(job_name, expected):
        """Assert that the job output matches `expected` on its columns. The leading columns must form a unique key."""
        columns = list(expected.columns)
        tables = to_sorted_pandas(JOBS[job_name](spark, str(folder)))[columns], expected
        actual, expected = (
            table.sort_values(columns, ignore_index=True) for table in tables
        )
        assert len(expected)
        pd.testing.assert_frame_equal(
            actual, expected, check_dtype=False, check_names=False, rtol=0, atol=1e-9
        )

    return assert_job_output


def test_wet_pattern_correlation_aligns_years_by_day_of_year(check, panel):
    rows = []
    for name, station_df in panel.groupby("location"):
        rain = station_df.set_index("day")[RAIN]
        wet_flags = {
            year: rain.reindex(pd.date_range(f"{year}-01-01", f"{year}-12-31"))
            .gt(0)
            .values
            for year in YEARS_BY_STATION[name]
        }
        for year_a, year_b in combinations(wet_flags, 2):
            n_days = min(len(wet_flags[year_a]), len(wet_flags[year_b]))
            rows.append(
                (
                    name,
                    year_a,
                    year_b,
                    n_days,
                    np.corrcoef(wet_flags[year_a][:n_days], wet_flags[year_b][:n_days])[
                        0, 1
                    ],
                )
            )
    check(
        "wet_pattern_correlation",
        pd.DataFrame(rows, columns=["location", "year_a", "year_b", "n_days", "r"]),
    )


def test_extreme_threshold_is_inclusive_and_persistence_skips_years_without_extremes(
    check, panel
):
    daily = panel.assign(
        year=panel.day.dt.year,
        threshold=panel.groupby("location")[RAIN].transform("quantile", 0.95),
    )
    by_year = daily[daily[RAIN] >= daily.threshold].groupby(
        ["location", "year", "threshold"]
    )[RAIN]
    extremes = by_year.agg(extreme_count="size", extreme_max="max").reset_index()
    check("yearly_extremes", extremes)
    persistence = extremes.groupby("location").agg(
        extreme_count_corr=("extreme_count", pd.Series.autocorr),
        extreme_max_corr=("extreme_max", pd.Series.autocorr),
        n_years=("year", "size"),
    )
    check("extreme_persistence", persistence.query("n_years >= 2").reset_index())


def test_top_station_totals_include_every_month(check, panel):
    row_counts = (
        panel.groupby("location")
        .size()
        .sort_values(ascending=False, kind="stable")
        .head(5)
    )
    totals = (
        panel[panel.location.isin(row_counts.index)]
        .set_index("day")
        .groupby("location")[RAIN]
        .resample("ME")
        .sum()
    )
    rows = [
        (name, end.date(), row_counts.index.get_loc(name) + 1, row_counts[name], mm)
        for (name, end), mm in totals.items()
    ]
    columns = ["location", "month_end", "station_rank", "station_rows", "total_mm"]
    check("top_station_monthly_totals", pd.DataFrame(rows, columns=columns))


def test_monthly_climatology_and_yearly_availability(check, panel, reports):
    by_month = panel.groupby(panel.day.dt.month.rename("month"))[RAIN]
    check(
        "monthly_climatology",
        by_month.agg(n_values="count", mean_rain="mean").reset_index(),
    )
    by_year = reports.set_index(pd.to_datetime(reports.date))[
        list(MEASURE_COLUMNS)
    ].resample("YE")
    availability = by_year.count().add_prefix("n_").assign(n_rows=by_year.size())
    check(
        "yearly_availability",
        availability.set_axis(availability.index.date).reset_index(names="year_end"),
    )


def test_fill_report_counts_imputed_values_per_stage(check, panel):
    rows = []
    for name, station_df in panel.dropna(how="all", subset=MEASURE_COLUMNS).groupby(
        "location"
    ):
        for column in TEMP_AND_WIND_COLUMNS:
            observed = station_df.set_index("day")[column].asfreq("D")
            interpolated = observed.interpolate(limit=3)
            month_filled = interpolated.fillna(
                interpolated.groupby(interpolated.index.month).transform("mean")
            )
            stage_counts = np.diff(
                [
                    0,
                    observed.count(),
                    interpolated.count(),
                    month_filled.count(),
                    len(observed),
                ]
            )
            longest_null_run = (
                observed.isna().groupby(observed.notna().cumsum()).sum().max()
            )
            rows.append(
                (name, column, len(observed), *stage_counts, 0, longest_null_run)
            )
    count_columns = [
        "n_days",
        "n_observed",
        "n_interpolated",
        "n_month_mean",
        "n_global_mean",
        "n_missing",
    ]
    check(
        "cleaning_fill_report",
        pd.DataFrame(
            rows,
            columns=["location", "column_name", *count_columns, "longest_null_run"],
        ),
    )


def test_label_quantiles_and_class_weights_treat_missing_rain_as_zero(check, panel):
    labeled = panel.dropna(how="all", subset=MEASURE_COLUMNS).fillna({RAIN: 0})
    quantiles = (
        labeled.groupby("location")[RAIN]
        .quantile([0.9, 0.95, 0.99, 0.995, 0.999, 1])
        .unstack()
    )
    quantile_columns = ["q90", "q95", "q99", "q995", "q999", "max_value"]
    check(
        "station_quantiles", quantiles.set_axis(quantile_columns, axis=1).reset_index()
    )
    train = labeled[
        labeled.day
        <= labeled.groupby("location").day.transform("max") - pd.DateOffset(months=24)
    ]
    counts = pd.crosstab(train.location, train[RAIN] > 1).set_axis(
        ["n_dry", "n_wet"], axis=1
    )
    weights = counts.assign(
        station_wet_weight=counts.n_dry / counts.n_wet.replace(0, np.nan),
        global_wet_weight=counts.n_dry.sum() / counts.n_wet.sum(),
    )
    check("class_balance", weights.reset_index())


def test_truth_join_is_case_insensitive_and_panel_join_is_case_sensitive(
    check, folder, log, panel
):
    def build_export_id(df):
        return df.location.str.lower() + pd.to_datetime(df.date).dt.strftime(
            "_%Y_%m_%d"
        )

    truth = pd.read_parquet(folder / "ground_truth.parquet")
    truth_by_id = truth.groupby(build_export_id(truth))[RAIN].agg(
        n_truth="size", gt="mean"
    )
    forecasts = log[["forecast_id"]].assign(
        id=build_export_id(log), prediksi=log.pred_ens
    )
    check("attach_truth", forecasts.join(truth_by_id, on="id").fillna({"n_truth": 0}))
    latest = log.drop_duplicates(STATION_DAY_KEY, keep="last").merge(
        panel, "left", STATION_DAY_KEY, sort=True
    )
    series = latest[STATION_DAY_KEY].assign(
        series_index=latest.groupby("location").cumcount(), actual=latest[RAIN]
    )
    check(
        "actual_vs_predicted",
        series.assign(
            predicted=latest.pred_ens, residual=latest.pred_ens - latest[RAIN]
        ),
    )


def test_errors_by_row_station_and_intensity(check, log):
    errors = pd.DataFrame(
        {name: log[f"pred_{name}"] - log[LABEL] for name in ("a", "b", "ens")}
    )
    error_dfs = [
        errors.add_prefix("err_"),
        errors.abs().add_prefix("abs_err_"),
        (errors**2).add_prefix("sq_err_"),
    ]
    check("forecast_errors", pd.concat([log.forecast_id, *error_dfs], axis=1))
    abs_errors = errors.dropna().abs().add_prefix("mae_")
    by_station = abs_errors.groupby(log.location).mean()
    ranks = by_station.mae_a.rank(method="first", ascending=False)
    check("mae_by_station", by_station.assign(worst_rank=ranks).reset_index())
    intensity = pd.cut(log[LABEL], [-1, 0, 10, 30, 100, np.inf], labels=False).rename(
        "bin_order"
    )
    check("mae_by_intensity", abs_errors.groupby(intensity).mean().reset_index())


def test_overview_counts_all_reports_and_distinct_station_days(spark, folder, reports):
    n_station_days = len(reports.drop_duplicates(STATION_DAY_KEY))
    future = pd.read_parquet(folder / "future_observations.parquet")
    assert sorted(map(tuple, JOBS["panel_overview"](spark, str(folder)).collect())) == [
        ("future_observations", *future.shape, 0, 0, None, None),
        (
            "observations",
            *reports.shape,
            len(YEARS_BY_STATION),
            n_station_days,
            reports.date.min(),
            reports.date.max(),
        ),
    ]
