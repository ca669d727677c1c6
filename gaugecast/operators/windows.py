"""Lag and rolling window features per station, or per entity for a generic panel.

Offsets are in rows, not days: on a panel with gaps, lag 1 is the previous report. All windows share
the same partitioning and ordering, so any number of them costs one shuffle and one sort.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugecast.functions.numeric import array_median
from gaugecast.schema import (
    MEAN_TEMP,
    MEAN_WIND,
    PEAK_60,
    WEATHER_PANEL_SPEC,
    PanelSpec,
    get_existing_columns,
    quoted,
)

# Maps each statistic to a window aggregate and an optional post-processing function.
STATISTICS = {
    "count": (F.count, lambda count: count.cast("int")),
    "mean": (F.avg, None),
    "sum": (F.sum, None),
    "min": (F.min, None),
    "max": (F.max, None),
    "median": (F.collect_list, array_median),
    "std": (F.var_samp, F.sqrt),
    "var": (F.var_samp, None),
}
# Spark re-evaluates a sliding frame for every row and aggregate, so these reuse the list collected for the median.
# The mean reuses the windowed sum and divides it by the length of that list.
_STATISTICS_WITH_MEDIAN = {
    "count": (F.collect_list, F.size),
    "mean": (F.sum, None),
    "min": (F.collect_list, F.array_min),
    "max": (F.collect_list, F.array_max),
}

# Number of preceding rows needed to compute the rolling weather features.
ROLLING_LOOKBACK_ROWS = 6


def station_date_window(partition_cols: Sequence[str] = ("location",)) -> WindowSpec:
    """Return a window partitioned by `partition_cols` (station by default) and ordered by date."""
    return Window.partitionBy(*partition_cols).orderBy("date")


def entity_date_window(spec: PanelSpec) -> WindowSpec:
    """Return a window partitioned by entity and ordered by date."""
    return Window.partitionBy(quoted(spec.entity)).orderBy(quoted(spec.date))


def with_lags(
    panel: DataFrame,
    lags: Mapping[str, Sequence[int]],
    name: str = "{column}_lag_{k}",
    fill_value: float | None = None,
    spec: PanelSpec = WEATHER_PANEL_SPEC,
) -> DataFrame:
    """Add lag columns at the row offsets in `lags`, skipping columns that are not in the panel."""
    window = entity_date_window(spec)
    lag_cols = {
        name.format(column=column, k=k): F.lag(quoted(column), k).over(window)
        for column in get_existing_columns(panel, lags)
        for k in lags[column]
    }
    return _with_filled_columns(panel, lag_cols, fill_value)


def with_trailing_stats(
    panel: DataFrame,
    spans: Mapping[str, Sequence[int]],
    statistics: Collection[str] = ("mean",),
    min_values: int | None = 1,
    name: str = "{column}_roll_{statistic}_{k}",
    fill_value: float | None = None,
    spec: PanelSpec = WEATHER_PANEL_SPEC,
) -> DataFrame:
    """Add rolling `statistics` of the non-null values in the preceding k rows, for each k in `spans`.

    Statistics other than the count are null with fewer than `min_values` values; None requires all k.
    """
    if unknown := set(statistics) - set(STATISTICS):
        raise ValueError(
            f"Unknown statistics {sorted(unknown)}; choose from {list(STATISTICS)}."
        )
    window = entity_date_window(spec)
    stat_fns = (
        STATISTICS | _STATISTICS_WITH_MEDIAN if "median" in statistics else STATISTICS
    )
    temp_cols, stat_cols = {}, {}
    for column in get_existing_columns(panel, spans):
        for k, statistic in product(spans[column], statistics):
            frame = window.rowsBetween(-k, -1)
            min_count = k if min_values is None else min_values
            agg_fn, post_fn = stat_fns[statistic]
            agg_name = f"_{agg_fn.__name__}_{column}_{k}"
            count_name = f"_count_{column}_{k}"
            temp_cols[agg_name] = agg_fn(quoted(column)).over(frame)
            value = (
                post_fn(F.col(quoted(agg_name))) if post_fn else F.col(quoted(agg_name))
            )
            if statistic == "mean" and "median" in statistics:
                value = F.try_divide(
                    value, F.size(quoted(f"_collect_list_{column}_{k}"))
                )
            if min_count > 1 and statistic != "count":
                temp_cols[count_name] = F.count(quoted(column)).over(frame)
                value = F.when(F.col(quoted(count_name)) >= min_count, value)
            stat_cols[name.format(column=column, statistic=statistic, k=k)] = value
    return _with_filled_columns(
        panel.withColumns(temp_cols), stat_cols, fill_value
    ).drop(*temp_cols)


def _with_filled_columns(
    panel: DataFrame, new_cols: dict[str, Column], fill_value: float | None
) -> DataFrame:
    result_df = panel.withColumns(new_cols)
    return (
        result_df
        if fill_value is None or not new_cols
        else result_df.fillna(fill_value, list(map(quoted, new_cols)))
    )


def with_delta_days(
    panel: DataFrame, spec: PanelSpec = WEATHER_PANEL_SPEC
) -> DataFrame:
    """Add `delta_days`, the number of days since the entity's previous row."""
    date_col = quoted(spec.date)
    return panel.withColumn(
        "delta_days",
        F.datediff(date_col, F.lag(date_col).over(entity_date_window(spec))),
    )


def with_lag_difference(
    panel: DataFrame, far: int = 7, near: int = 1, spec: PanelSpec = WEATHER_PANEL_SPEC
) -> DataFrame:
    """Add `target_lag_<far>_minus_<near>`: the target at lag `far` minus the target at lag `near`."""
    far_lag, near_lag = (
        F.lag(quoted(spec.target), k).over(entity_date_window(spec))
        for k in (far, near)
    )
    return panel.withColumn(f"target_lag_{far}_minus_{near}", far_lag - near_lag)


def with_lag_or_current(
    panel: DataFrame,
    columns: Sequence[str] = (MEAN_TEMP, PEAK_60, MEAN_WIND),
    lag: int = 1,
) -> DataFrame:
    """Add `<column>_lag<lag>`: the lagged value, falling back to the current value if it is null."""
    window = station_date_window()
    return panel.withColumns(
        {
            f"{name}_lag{lag}": F.coalesce(F.lag(name, lag).over(window), name)
            for name in columns
        }
    )


def rolling_weather_features(
    partition_cols: Sequence[str] = ("location",)
) -> dict[str, Column]:
    """Return the 7-row mean temperature and wind and the 3-row maximum hourly peak, including the current row."""
    window = station_date_window(partition_cols)
    window_7d = window.rowsBetween(-ROLLING_LOOKBACK_ROWS, 0)
    window_3d = window.rowsBetween(-2, 0)
    return {
        "mean_temp_roll_7d": F.avg(MEAN_TEMP).over(window_7d),
        "max_rain_roll_3d": F.max(PEAK_60).over(window_3d),
        "mean_wind_roll_7d": F.avg(MEAN_WIND).over(window_7d),
    }
