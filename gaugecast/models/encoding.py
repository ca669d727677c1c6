"""Feature encoders for the station, month and date."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gaugecast.functions.dates import time_sigmoid
from gaugecast.models.base import DataclassModel, DataclassEstimator, Lookup
from gaugecast.operators.ordering import with_global_row_number
from gaugecast.schema import (
    LABEL,
    PEAK_RAIN_COLUMNS,
    TEMP_AND_WIND_COLUMNS,
    WEATHER_PANEL_SPEC,
    PanelSpec,
    quoted,
)

# Weight of the prior, in pseudo-observations, when shrinking a target encoding towards the overall mean.
SMOOTHING_ROWS = 50.0


@dataclass(eq=False)
class StationMonthEncoder(DataclassEstimator):
    """Target encoder that learns the mean `label` per station and calendar month within each `scope` group.

    With `smoothing` 0 the unsmoothed mean is used, which is null for a month that has only null labels.
    With a different `spec`, its entity column is used instead of the station.
    """

    label: str = LABEL
    smoothing: float = SMOOTHING_ROWS
    output: str = "te_location_month"
    scope: Sequence[str] = ()
    spec: PanelSpec = WEATHER_PANEL_SPEC

    def _fit(self, df: DataFrame) -> "FittedStationMonths":
        if self.label not in df.columns:
            raise ValueError(f"Target encoding needs the label column {self.label}.")
        keys = list(dict.fromkeys([self.spec.entity, *self.scope]))
        label = quoted(self.label)
        monthly_stats_df = df.groupBy(
            *map(quoted, keys), F.month(quoted(self.spec.date)).alias("_month")
        ).agg(
            F.struct(F.count(label).alias("n"), F.sum(label).alias("total")).alias(
                "_labels"
            )
        )
        station_lookup = Lookup.compute(
            monthly_stats_df.groupBy(*map(quoted, keys)).agg(
                F.map_from_entries(F.collect_list(F.struct("_month", "_labels"))).alias(
                    "_by_month"
                ),
                F.struct(
                    F.sum("_labels.n").alias("n"), F.sum("_labels.total").alias("total")
                ).alias("_all_months"),
            ),
            keys,
        )
        prior = F.try_divide(F.sum("_all_months.total"), F.sum("_all_months.n")).alias(
            "_prior"
        )
        prior_lookup = Lookup.compute(
            station_lookup.table.groupBy(*self.scope).agg(prior), self.scope
        )
        return FittedStationMonths(
            self.smoothing, self.output, station_lookup, prior_lookup, self.spec
        )


@dataclass(eq=False)
class FittedStationMonths(DataclassModel):
    """Adds the target encoding of each row's station and month; unseen pairs get the overall mean.

    Also adds `seen`, `n_train` (the number of training labels for the pair) and `te_location`, the
    station's target encoding over all months.
    """

    smoothing: float
    output: str
    stations: Lookup
    overall: Lookup
    spec: PanelSpec

    def _transform(self, df: DataFrame) -> DataFrame:
        month_stats = F.try_element_at("_by_month", F.month(quoted(self.spec.date)))
        new_columns = {
            "seen": month_stats.isNotNull(),
            "n_train": F.coalesce(month_stats.n, F.lit(0)),
            self.output: self._shrunk_mean(month_stats),
            "te_location": self._shrunk_mean(F.col("_all_months")),
        }
        joined_df = self.overall.attach(self.stations.attach(df))
        return joined_df.withColumns(new_columns).select(
            *map(quoted, [*df.drop(*new_columns).columns, *new_columns])
        )

    def _shrunk_mean(self, label_stats: Column) -> Column:
        prior = F.col("_prior")
        mean = F.try_divide(
            F.coalesce(label_stats.total, F.lit(0)) + self.smoothing * prior,
            label_stats.n + self.smoothing,
        )
        return F.when(label_stats.isNull(), prior).otherwise(mean)


@dataclass(eq=False)
class TrendEncoder(DataclassEstimator):
    """Learns the training date range, so that the trend feature is consistent across batches."""

    span_padding: float = 0.0
    scope: Sequence[str] = ()

    def _fit(self, df: DataFrame) -> "FittedTrend":
        bounds_df = df.groupBy(*self.scope).agg(
            F.min("date").alias("trend_start"), F.max("date").alias("trend_end")
        )
        return FittedTrend(self.span_padding, Lookup.compute(bounds_df, self.scope))


@dataclass(eq=False)
class FittedTrend(DataclassModel):
    """Adds `time_sigmoid`, which keeps increasing after the last training date."""

    span_padding: float
    bounds: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        trend = time_sigmoid(
            F.col("trend_start"), F.col("trend_end"), self.span_padding
        )
        return self.bounds.attach(df).select(
            *df.drop("time_sigmoid").columns, trend.alias("time_sigmoid")
        )


@dataclass(eq=False)
class OneHotDesignEncoder(DataclassEstimator):
    """Learns a one-hot index for every station, in code point order; the `measures` follow in the vector."""

    measures: Sequence[str] = (*PEAK_RAIN_COLUMNS, *TEMP_AND_WIND_COLUMNS)

    def _fit(self, df: DataFrame) -> "FittedDesign":
        ranked_df = with_global_row_number(
            df.select("location").distinct(), ["location"], "rank"
        )
        positions = Lookup.compute(
            ranked_df.select("location", (F.col("rank") - 1).alias("position")),
            ["location"],
        )
        return FittedDesign(self.measures, positions.table.count(), positions)


@dataclass(eq=False)
class FittedDesign(DataclassModel):
    """Adds `features`, a sparse MLlib vector of the one-hot station followed by the measures (NaN if missing).

    An unseen station is encoded as all zeros. MLlib's own indexer and encoder store every category in the
    schema metadata, which does not scale to millions of stations; here the categories stay in a lookup table.
    """

    measures: Sequence[str]
    n_stations: int
    positions: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        vector_size = self.n_stations + len(self.measures)
        one_hot_indices = F.array_compact(F.array("position"))
        measures = F.array(
            *[F.coalesce(name, F.lit(float("nan"))) for name in self.measures]
        )
        sparse_struct = F.struct(
            F.lit(0).cast("tinyint").alias("type"),
            F.lit(vector_size).alias("size"),
            F.concat(
                one_hot_indices, F.lit(list(range(self.n_stations, vector_size)))
            ).alias("indices"),
            F.concat(
                F.array_repeat(F.lit(1.0), F.size(one_hot_indices)), measures
            ).alias("values"),
        )
        # Spark cannot cast a struct to a vector, so round-trip it through JSON.
        vector_json = F.to_json(F.struct(sparse_struct.alias("vector")))
        vector = F.from_json(
            vector_json, StructType([StructField("vector", VectorUDT())])
        )["vector"]
        return self.positions.attach(df).select(*df.columns, vector.alias("features"))

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace `features` with its size (`width`), the station's one-hot index (`hot_index`) and the measures."""
        sparse_struct = F.unwrap_udt("features")
        first_index = sparse_struct["indices"][0]
        n_measures = len(self.measures)
        measures = [
            F.nanvl(
                F.element_at(sparse_struct["values"], i - n_measures), F.lit(None)
            ).alias(name)
            for i, name in enumerate(self.measures)
        ]
        return df.select(
            *df.drop("features", *self.measures).columns,
            sparse_struct["size"].alias("width"),
            F.when(first_index < self.n_stations, first_index).alias("hot_index"),
            *measures,
        )
