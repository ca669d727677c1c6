"""Preprocessing that turns a panel's raw measures into input features for tree models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugecast.functions.dates import calendar_features
from gaugecast.functions.weather import (
    interaction_features,
    temperature_features,
    wind_rain_features,
)
from gaugecast.models.base import DataclassModel, DataclassEstimator
from gaugecast.models.encoding import (
    FittedStationMonths,
    FittedTrend,
    StationMonthEncoder,
    TrendEncoder,
)
from gaugecast.models.imputation import FittedMedians, MedianImputer
from gaugecast.operators.windows import rolling_weather_features
from gaugecast.schema import (
    CLIMATE_SERIES,
    LABEL,
    PEAK_RAIN_COLUMNS,
    WEATHER_COLUMNS,
    get_existing_columns,
)
from gaugecast.session import run_concurrently

# The trees do not support nulls, so missing values are replaced with a sentinel above all real values to split on.
MISSING_SENTINEL = 1e30

# Feature groups that can be excluded via `without`. Dropping the rolling features lets each row be
# scored independently, and dropping the same-day features avoids leaking that day's rainfall.
ROLLING_FEATURES = ("mean_temp_roll_7d", "max_rain_roll_3d", "mean_wind_roll_7d")
SAME_DAY_RAIN_FEATURES = (
    *PEAK_RAIN_COLUMNS,
    *[f"{peak}_bin" for peak in PEAK_RAIN_COLUMNS],
    "rain_intensity_ratio",
    "max_rain_roll_3d",
    "wind_x_rain",
    "dmi_x_rainfall",
)


def to_feature_array(columns: Sequence[str]) -> Column:
    """Assemble `columns` into an array of finite floats.

    `least` skips nulls and orders NaN highest, so both become `MISSING_SENTINEL`. Casting to single
    precision also removes rounding noise from distributed sums, which keeps models reproducible.
    """
    exprs = (
        f"float(greatest(least(`{name}`, {MISSING_SENTINEL}), -{MISSING_SENTINEL}))"
        for name in columns
    )
    return F.expr(f"array({', '.join(exprs)})")


@dataclass(eq=False)
class FeaturePreprocessor(DataclassEstimator):
    """Fits medians, date bounds and target encodings of `label`, separately for each `scope` group.

    `without` lists features to exclude. Any climate series in the input are also used as features.
    """

    label: str = LABEL
    scope: Sequence[str] = ()
    without: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> "FittedPreparation":
        estimators = (
            MedianImputer(scope=self.scope),
            TrendEncoder(scope=self.scope),
            StationMonthEncoder(self.label, scope=self.scope),
        )
        models = run_concurrently(
            df.sparkSession, *[partial(estimator.fit, df) for estimator in estimators]
        )
        return FittedPreparation(
            self.scope, self.without, get_existing_columns(df, CLIMATE_SERIES), *models
        )


@dataclass(eq=False)
class FittedPreparation(DataclassModel):
    """Imputes the measures and adds the columns listed in `features`. Never reads a label column."""

    scope: Sequence[str]
    without: Sequence[str]
    climate_series: Sequence[str]
    medians: FittedMedians
    trend: FittedTrend
    encoding: FittedStationMonths

    @cached_property
    def _calendar(self) -> dict[str, Column]:
        return calendar_features()

    @cached_property
    def _weather(self) -> dict[str, Column]:
        rolling = rolling_weather_features(self.encoding.stations.keys)
        return (
            temperature_features()
            | wind_rain_features()
            | rolling
            | interaction_features(self.climate_series)
        )

    @property
    def features(self) -> list[str]:
        """Names of the feature columns. Excludes the date, role and label columns."""
        names = [
            *WEATHER_COLUMNS,
            *self._calendar,
            "time_sigmoid",
            self.encoding.output,
            *self._weather,
            *self.climate_series,
        ]
        return [name for name in names if name not in self.without]

    @property
    def inputs(self) -> list[str]:
        """Names of the columns assembled by `with_inputs`, in array order."""
        return ["te_location", *self.features]

    def _transform(self, df: DataFrame) -> DataFrame:
        # Rolling features need a sort, so compute them before the join widens each row with twelve monthly encodings.
        weather_df = self.medians.transform(df).withColumns(self._weather)
        return self.encoding.transform(self.trend.transform(weather_df)).withColumns(
            self._calendar
        )

    def with_inputs(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the array column `output_col` with the station encoding and `features`, leaving other columns unchanged.

        The station is target-encoded by its mean label, the optimal ordering for a categorical tree split.
        Unlike one-hot encoding, this keeps the feature count fixed as stations are added.
        """
        backup_cols = {
            f"_unfilled_{measure}": F.col(measure) for measure in WEATHER_COLUMNS
        }
        original_exprs = [
            (
                f"_unfilled_{column} AS {column}"
                if column in WEATHER_COLUMNS
                else f"`{column}`"
            )
            for column in df.columns
        ]
        prepared_df = self.transform(df.withColumns(backup_cols))
        return prepared_df.select(
            *map(F.expr, original_exprs),
            to_feature_array(self.inputs).alias(output_col),
        )
