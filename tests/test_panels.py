"""Compare panel features with pandas reference results when using custom column names."""

import numpy as np
import pandas as pd
import pytest
from helpers import day, to_sorted_pandas
from gaugecast.models.panel_features import PanelFeatureEstimator
from gaugecast.plans.panels import named_panel_features
from gaugecast.schema import PanelSpec


def make_records(spec, entities):
    """Generate three years of synthetic readings, including same-day records and missing or infinite values."""
    rng = np.random.default_rng(4)
    offsets = pd.to_timedelta(rng.integers(0, 1100 * 24, 600), "h")
    df = pd.DataFrame(
        {
            spec.entity: rng.choice(entities, 600),
            spec.date: pd.Timestamp("2021-02-28") + offsets,
        }
    )
    for name in spec.values:
        df[name] = np.where(
            rng.random(600) < 0.2,
            rng.choice([np.nan, np.inf], 600),
            rng.normal(size=600),
        )
    is_new_entity = df[spec.entity] == entities[-1]
    return df[~is_new_entity | (df[spec.date] > "2023-06-01")].astype(
        {spec.date: "datetime64[us]"}
    )


def reference_features(df, spec):
    df = df.replace(np.inf, np.nan).assign(**{spec.date: df[spec.date].dt.normalize()})
    panel = df.groupby(spec.key, as_index=False)[spec.values].mean()
    entity = panel[spec.entity]
    date = panel[spec.date]
    by_entity = panel.groupby(spec.entity)
    is_train = date <= by_entity[spec.date].transform("max") - pd.DateOffset(months=24)
    features = {
        "role": np.where(is_train, "train", "validation"),
        "delta_days": by_entity[spec.date].diff().dt.days,
    }
    for name in spec.measures:
        train_values = panel[name].where(is_train)
        features[f"{name}_filled"] = (
            panel[name]
            .fillna(train_values.groupby(entity).transform("median"))
            .fillna(train_values.median())
        )
    for name in spec.values:
        for k in (1, 2, 3, 7, 14, *((28, 60, 91) if name == spec.target else ())):
            features[f"{name}_lag_{k}"] = by_entity[name].shift(k)
            features[f"{name}_roll_mean_{k}"] = by_entity[name].transform(
                lambda values: values.shift().rolling(k, 1).mean()
            )
    features["target_lag_7_minus_1"] = by_entity[spec.target].shift(7) - by_entity[
        spec.target
    ].shift(1)
    train_values = panel[spec.target].where(is_train)
    by_entity_month = train_values.groupby([entity, date.dt.month])
    features["te_entity_month"] = (
        by_entity_month.transform("sum") + 50 * train_values.mean()
    ) / (by_entity_month.transform("count") + 50)
    return panel.assign(**features, **{spec.date: date.dt.date})


@pytest.mark.parametrize(
    ("kind", "spec", "entities"),
    [
        (
            "parquet",
            PanelSpec("meter.id", "read `at`", "kW h", ("date", "temp.c", "value")),
            [7, -1, 2**40],
        ),
        ("csv", PanelSpec("previous", "location", "Sales"), ["a", "A, b", "é"]),
    ],
)
def test_features_and_gaps_match_pandas_with_custom_column_names(
    spark, tmp_path, kind, spec, entities
):
    records = make_records(spec, entities)
    getattr(records, f"to_{kind}")(tmp_path / f"readings.{kind}", index=False)
    actual = named_panel_features(
        spark,
        tmp_path,
        tmp_path / "out",
        "readings",
        *spec.key,
        spec.target,
        spec.measures,
    )
    actual = to_sorted_pandas(actual)
    expected = reference_features(records, spec)
    assert set(expected.role[expected[spec.entity] == entities[-1]]) == {"validation"}
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, check_like=True, atol=1e-9
    )

    expected_gaps = expected.delta_days.where(expected.delta_days >= 2).groupby(
        expected[spec.entity]
    )
    gaps = pd.read_parquet(tmp_path / "out" / "gaps").set_index(spec.entity)
    assert (
        gaps.num_gaps.to_dict() == expected_gaps.count().to_dict()
        and gaps.max_gap_days.to_dict() == expected_gaps.max().to_dict()
    )
    assert (gaps.examples.str.count("→") == 5).all()


def test_column_name_collisions_are_rejected():
    with pytest.raises(ValueError, match="twice"):
        PanelSpec("id", "day", "x", ("X",))
    with pytest.raises(ValueError, match="Role.*x_lag_1"):
        PanelFeatureEstimator(PanelSpec("Role", "day", "x", ("x_lag_1",)))
