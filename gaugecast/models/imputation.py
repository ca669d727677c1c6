"""Median imputation for missing measures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.models.base import DataclassModel, DataclassEstimator, Lookup
from gaugecast.operators.distributions import compute_quantiles, value_counts
from gaugecast.schema import WEATHER_PANEL_SPEC, PanelSpec, get_existing_columns, quoted
from gaugecast.session import run_concurrently, get_bucket_count


@dataclass(eq=False)
class MedianImputer(DataclassEstimator):
    """Computes exact per-entity and overall medians for `columns`, which default to the measures of `spec`.

    Medians are computed separately for each `scope` group, such as a fold. Columns missing from the
    input are skipped. Raises ValueError if all are missing, or if any is missing and `strict` is set.
    """

    columns: Sequence[str] | None = None
    scope: Sequence[str] = ()
    strict: bool = False
    spec: PanelSpec = WEATHER_PANEL_SPEC

    def _fit(self, panel: DataFrame) -> "FittedMedians":
        requested_cols = self.spec.measures if self.columns is None else self.columns
        columns = get_existing_columns(panel, requested_cols)
        if not columns or (self.strict and len(columns) < len(requested_cols)):
            raise ValueError(
                f"The rows lack {sorted(set(requested_cols) - set(columns))}."
            )
        tasks_by_level = {"entity": lambda: self._entity_medians(panel, columns)}
        if self.spec.entity not in self.scope:
            tasks_by_level["overall"] = lambda: self._overall_medians(panel, columns)
        return FittedMedians(
            columns,
            dict(
                zip(
                    tasks_by_level,
                    run_concurrently(panel.sparkSession, *tasks_by_level.values()),
                )
            ),
        )

    def _entity_medians(self, panel: DataFrame, columns: list[str]) -> Lookup:
        keys = list(dict.fromkeys([self.spec.entity, *self.scope]))
        medians = [F.median(quoted(name)).alias(f"_entity_{name}") for name in columns]
        partitioned_df = (
            panel if get_bucket_count(panel) else panel.repartition(*map(quoted, keys))
        )
        return Lookup.compute(
            partitioned_df.groupBy(*map(quoted, keys)).agg(*medians), keys
        )

    def _overall_medians(self, panel: DataFrame, columns: list[str]) -> Lookup:
        quantiles_df = compute_quantiles(
            value_counts(panel, columns, self.scope), {"median": 0.5}, self.scope
        )
        medians = [
            F.max(F.when(F.col("column_name") == name, F.col("median"))).alias(
                f"_overall_{name}"
            )
            for name in columns
        ]
        return Lookup.compute(
            quantiles_df.groupBy(*self.scope).agg(*medians), self.scope
        )


@dataclass(eq=False)
class FittedMedians(DataclassModel):
    """Fills nulls with the entity's median, falling back to the overall median. Supports unseen entities."""

    columns: Sequence[str]
    medians: dict[str, Lookup]

    def _transform(self, df: DataFrame) -> DataFrame:
        joined_df = df
        for lookup in self.medians.values():
            joined_df = lookup.attach(joined_df)
        imputed_cols = {
            name: F.coalesce(
                quoted(name), *[quoted(f"_{level}_{name}") for level in self.medians]
            )
            for name in get_existing_columns(df, self.columns)
        }
        return joined_df.withColumns(imputed_cols).select(*map(quoted, df.columns))
