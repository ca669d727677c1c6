"""Synthetic station networks for the tests. All names and readings are fictitious."""

import datetime
import math

import numpy as np
from helpers import day

from gaugecast.schema import (
    CLIMATE_SERIES,
    MEASURE_COLUMNS,
    PEAK_RAIN_COLUMNS,
    RAIN,
    TEMP_AND_WIND_COLUMNS,
    WEATHER_COLUMNS,
)

FUTURE_DAYS = 12


def generate_regional_rain(
    rng: np.random.Generator, n_stations: int, n_days: int, correlation: float = 0.93
) -> np.ndarray:
    """Generate long-tailed daily rainfall that is correlated across stations and zero about half the time."""
    noise = math.sqrt(1 - correlation**2) * rng.normal(size=(n_stations, n_days))
    return (
        12 * np.maximum(correlation * rng.normal(size=n_days) + noise, 0) ** 1.8
    ).round(1)


def measures(rng: np.random.Generator, rain: float) -> dict[str, float]:
    """Generate one day's measurements, with peak rain values strongly correlated with the daily total."""
    mean_temp = 28 - rain / 20 + rng.normal()
    wind = rng.uniform(2, 15)
    peak_ratio = rng.uniform(0.7, 1)
    values = (
        rain,
        mean_temp,
        mean_temp + rng.uniform(2, 6),
        mean_temp - rng.uniform(2, 5),
        wind,
        wind * rng.uniform(2, 4),
    )
    peaks = (rain * peak_ratio * fraction for fraction in (0.6, 0.8, 1))
    return {
        name: round(float(value), 1)
        for name, value in zip(MEASURE_COLUMNS, (*values, *peaks))
    }


def add_report_metadata(reports: list[dict]) -> list[dict]:
    """Add a sequential `report_id` and a next-morning `received_at` timestamp to each report."""
    arrival_delay = datetime.timedelta(days=1, hours=6)
    return [
        {
            "report_id": report_id,
            "received_at": datetime.datetime.fromordinal(row["date"].toordinal())
            + arrival_delay,
        }
        | row
        for report_id, row in enumerate(reports)
    ]


def make_weather_tables() -> dict[str, list[dict]]:
    """Build tables with 300 training days, 60 validation days two years later, and the forecast period."""
    rng = np.random.default_rng(1)
    offsets = [*range(-1100, -800), *range(-60, FUTURE_DAYS)]
    names = ["Alder", "Birch, Upper", "Cédre", "Dune", "Elm", "Fen"]
    rain_by_station = dict(
        zip(
            names,
            np.vstack([generate_regional_rain(rng, 3, len(offsets)) for _ in range(2)]),
        )
    )
    rain_by_station["Always_Dry"] = np.zeros(len(offsets))
    rain_by_station |= {
        "Young": rain_by_station["Elm"],
        "Unseen": rain_by_station["Fen"],
        "Brief": rain_by_station["Dune"],
    }
    start_offsets = {"Young": -40, "Unseen": 0, "Brief": -3}
    rows = [
        {"location": name, "date": day(offset)} | measures(rng, rain)
        for name, series in rain_by_station.items()
        for offset, rain in zip(offsets, series)
        if offset >= start_offsets.get(name, offsets[0]) and rng.random() > 0.02
    ]
    for row in rows:
        if row["location"] == "Dune":
            row.update(dict.fromkeys(TEMP_AND_WIND_COLUMNS))
        if rng.random() < 0.1:
            row[rng.choice(WEATHER_COLUMNS)] = rng.choice([None, math.nan, math.inf])
    future_rows = [row for row in rows if row["date"] >= day(0)]
    truth_rows = [dict(row) for row in future_rows]
    future_rows[0].update(dict.fromkeys(WEATHER_COLUMNS))
    return {
        "observations": add_report_metadata(
            [row for row in rows if row["date"] < day(0)]
        ),
        "future_observations": add_report_metadata(future_rows),
        "ground_truth": truth_rows,
        "stations": [
            {"location": name, "nearby": names[i // 3 * 3 :][:3]}
            for i, name in enumerate(names)
        ],
    }


def _inject_bad_values(rng: np.random.Generator, row: dict, columns) -> dict:
    bad_values = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5, 350.0]
    return row | {
        name: bad_values[rng.integers(len(bad_values))]
        for name in columns
        if rng.random() < 0.12
    }


def make_dirty_tables() -> dict[str, list[dict]]:
    """Build every input table with the data quality issues that the jobs must handle."""
    rng = np.random.default_rng(2)
    offsets = [
        *range(-2935, -2915),
        *range(-1410, -1395),
        *range(-1130, -1085),
        *range(-100, 4),
    ]
    names = [
        "Höhe",
        "HÖHE",
        ' Pier, "Outer" ',
        "O'Neil (East)",
        "𝒵one",
        "ｚone",
        "x" * 300,
        "",
        "two\nlines",
    ]
    rain_by_station = dict(
        zip(names, generate_regional_rain(rng, len(names), len(offsets)))
    )
    rows = [
        _inject_bad_values(
            rng,
            {"location": name, "date": day(offset)} | measures(rng, rain),
            WEATHER_COLUMNS,
        )
        for name, series in rain_by_station.items()
        for offset, rain in zip(offsets, series)
        if rng.random() > 0.03
    ]
    for row in rows:
        if rng.random() < 0.03:
            row[RAIN] = rng.choice([None, math.nan, math.inf, -0.5])
    for offset in offsets[20:]:
        key = {"date": day(offset)}
        rows.append(key | {"location": "Constant", RAIN: 0.1})
        rows.append(
            key
            | {"location": "No_Rain"}
            | measures(rng, 0)
            | dict.fromkeys([RAIN, *PEAK_RAIN_COLUMNS])
        )
    rows += [
        {"location": "Silent", "date": day(-5)},
        {"location": "Once", "date": day(-9), RAIN: 7.0},
    ]
    rows_to_correct = [rows[i] for i in rng.integers(len(names) * 150, size=200)]
    rows += [
        row
        | (measures(rng, 3.3) if rng.random() < 0.8 else dict.fromkeys(MEASURE_COLUMNS))
        for row in rows_to_correct
    ]

    def simulate_ingestion(reports: list[dict]) -> list[dict]:
        reports = add_report_metadata(reports)
        return list(rng.permutation(reports + reports[::17]))

    forecast_log = []
    for i, row in enumerate(rows[::2]):
        rain = row.get(RAIN)
        finite_rain = rain if rain is not None and math.isfinite(rain) else 0
        pred_a, pred_b = (
            round(max(finite_rain * rng.uniform(0.3, 1.2) + rng.normal(), 0), 1)
            for _ in range(2)
        )
        scores = {
            "p_wet": round(pred_a / (pred_a + 2), 1),
            "pred_a": pred_a,
            "pred_b": pred_b,
            "pred_ens": (pred_a + pred_b) / 2,
            "y_true": rain,
        }
        forecast_log.append(
            _inject_bad_values(rng, row | scores | {"forecast_id": i}, scores)
        )
    future_rows = [row for row in rows if row["date"] >= day(0)] + [
        {"location": "New", "date": day(1)}
    ]
    nearby_lists = [
        None,
        [],
        [None, "Nowhere"],
        [names[3], names[0], names[0], None],
        names,
        ["No_Rain"],
        ["Once", "Silent"],
    ]
    return {
        "observations": simulate_ingestion(
            [row for row in rows if row["date"] < day(0)]
        ),
        "future_observations": simulate_ingestion(future_rows),
        "ground_truth": [
            row | {"location": row["location"].upper()} for row in rows[::3]
        ]
        + rows[::5],
        "forecast_log": forecast_log,
        "stations": [
            {
                "location": name,
                "network": [None, "north", "north", "North"][i % 4],
                "nearby": nearby,
            }
            for i, (name, nearby) in enumerate(zip(names, nearby_lists))
        ],
        "external_series": [
            _inject_bad_values(
                rng,
                {"date": day(offset), **dict(zip(CLIMATE_SERIES, rng.normal(size=4)))},
                CLIMATE_SERIES,
            )
            for offset in offsets[::2]
        ],
        "lineitem": [
            {
                "l_suppkey": len(row["location"]) or None,
                "l_shipdate": row["date"] if i % 50 else None,
                "l_quantity": row.get(RAIN),
                "l_extendedprice": row.get(PEAK_RAIN_COLUMNS[0]),
            }
            for i, row in enumerate(rows)
        ],
    }
