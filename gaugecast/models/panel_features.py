"""Feature engineering for any daily panel, using the column names in its `PanelSpec`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.models.base import DataclassModel, DataclassEstimator
from gaugecast.models.encoding import (
    SMOOTHING_ROWS,
    FittedStationMonths,
    StationMonthEncoder,
)
from gaugecast.models.imputation import FittedMedians, MedianImputer
from gaugecast.operators.history import MEASURE_LAGS, RAIN_LAGS, own_history_columns
from gaugecast.operators.windows import (
    with_delta_days,
    with_lag_difference,
    with_lags,
    with_trailing_stats,
)
from gaugecast.schema import PanelSpec, quoted
from gaugecast.session import run_concurrently

# Intermediate columns added by the holdout split and the target encoding.
_RESERVED_COLUMNS = ("role", "cutoff", "seen", "n_train", "te_location")


def _add_imputation_columns(panel: DataFrame, spec: PanelSpec) -> DataFrame:
    return panel.withColumns(
        {f"{name}_filled": F.col(quoted(name)) for name in spec.measures}
    )


@dataclass(eq=False)
class PanelFeatureEstimator(DataclassEstimator):
    """Fits median imputation for the measures and a smoothed target encoding per entity and calendar month.

    Raises ValueError if a column name in `spec` collides with a generated column.
    """

    spec: PanelSpec
    target_lags: Sequence[int] = RAIN_LAGS
    measure_lags: Sequence[int] = MEASURE_LAGS
    smoothing: float = SMOOTHING_ROWS

    def __post_init__(self):
        super().__post_init__()
        generated_cols = {name.lower() for name in (*self.features, *_RESERVED_COLUMNS)}
        if conflicting_cols := [
            name
            for name in (*self.spec.key, *self.spec.values)
            if name.lower() in generated_cols
        ]:
            raise ValueError(
                f"Rename {conflicting_cols}: columns of these names are added to the panel."
            )

    @property
    def _lags(self) -> dict[str, Sequence[int]]:
        return dict.fromkeys(self.spec.measures, self.measure_lags) | {
            self.spec.target: self.target_lags
        }

    @property
    def _filled(self) -> list[str]:
        return [f"{name}_filled" for name in self.spec.measures]

    @property
    def features(self) -> list[str]:
        """Names of the columns added by the fitted model."""
        lag_cols = [*own_history_columns(self._lags), "target_lag_7_minus_1"]
        return ["delta_days", *self._filled, *lag_cols, "te_entity_month"]

    def _fit(self, df: DataFrame) -> "FittedPanelFeatures":
        imputer = MedianImputer(self._filled, spec=self.spec)
        encoder = StationMonthEncoder(
            self.spec.target, self.smoothing, "te_entity_month", spec=self.spec
        )
        medians, encoding = run_concurrently(
            df.sparkSession,
            lambda: (
                imputer.fit(_add_imputation_columns(df, self.spec))
                if self.spec.measures
                else None
            ),
            lambda: encoder.fit(df),
        )
        return FittedPanelFeatures(
            self.spec, self._lags, self.features, medians, encoding
        )


@dataclass(eq=False)
class FittedPanelFeatures(DataclassModel):
    """Adds the `features` columns to a panel. Supports unseen entities.

    Lags and trailing means use row-based windows per entity over the unimputed values. Each measure
    also gets a copy imputed with the entity's median, falling back to the overall median.
    """

    spec: PanelSpec
    lags: dict[str, Sequence[int]]
    features: Sequence[str]
    medians: FittedMedians | None
    encoding: FittedStationMonths

    def _transform(self, panel: DataFrame) -> DataFrame:
        imputed_df = (
            self.medians.transform(_add_imputation_columns(panel, self.spec))
            if self.medians
            else panel
        )
        return (
            self.encoding.transform(imputed_df)
            .transform(with_delta_days, self.spec)
            .transform(with_lags, self.lags, spec=self.spec)
            .transform(with_trailing_stats, self.lags, spec=self.spec)
            .transform(with_lag_difference, spec=self.spec)
            .select(*map(quoted, [*panel.drop(*self.features).columns, *self.features]))
        )
