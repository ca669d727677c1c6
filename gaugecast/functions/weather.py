"""Row-level features derived from daily weather measurements."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugecast.functions.numeric import bin_index, safe_divide
from gaugecast.schema import (
    MAX_TEMP,
    MAX_WIND,
    MEAN_TEMP,
    MEAN_WIND,
    MIN_TEMP,
    PEAK_30,
    PEAK_60,
    PEAK_RAIN_COLUMNS,
    WET_THRESHOLD_MM,
)

# Avoids division by zero for denominators that are often exactly zero.
DIVISOR_EPSILON = 1e-6

# Bin edges: temperature range and asymmetry in °C, position as a fraction, rainfall in millimetres.
TEMP_RANGE_EDGES = (0, 5, 10, 15, 20, 100)
TEMP_POSITION_EDGES = (0, 0.33, 0.66, 1)
TEMP_ASYMMETRY_EDGES = (-100, -2, 2, 100)
PEAK_RAIN_EDGES = (0, 0.1, 1, 5, 10, 20, 50, 300)
INTENSITY_EDGES = (-1, 0, 10, 30, 100, math.inf)
INTENSITY_LABELS = ("no_rain", "light", "moderate", "heavy", "extreme")


def is_wet(rain: Column, threshold: float = WET_THRESHOLD_MM) -> Column:
    """Return 1 if rainfall is strictly above `threshold`, otherwise 0. Null rainfall counts as dry."""
    return F.when(rain > threshold, 1).otherwise(0)


def rain_intensity_features(rain: Column) -> dict[str, Column]:
    """Return the rainfall intensity label (`rain_bin`) and its ordinal from dry to extreme (`bin_order`)."""
    bin_order = bin_index(rain, INTENSITY_EDGES, include_lowest=False)
    return {
        "rain_bin": F.get(F.lit(list(INTENSITY_LABELS)), bin_order),
        "bin_order": bin_order,
    }


def temperature_shape_features() -> dict[str, Column]:
    """Return features for the daily temperature range and the position of the mean within it."""
    min_temp = F.col(MIN_TEMP)
    mean_temp = F.col(MEAN_TEMP)
    max_temp = F.col(MAX_TEMP)
    temp_range = max_temp - min_temp
    mean_minus_min = mean_temp - min_temp
    max_minus_mean = max_temp - mean_temp
    return {
        "temp_range_c": temp_range,
        "temp_mean_minus_min": mean_minus_min,
        "temp_max_minus_mean": max_minus_mean,
        "temp_mean_position": F.try_divide(
            mean_minus_min, temp_range + DIVISOR_EPSILON
        ),
        "temp_asymmetry": mean_minus_min - max_minus_mean,
    }


def temperature_features(
    range_edges: Sequence[float] = TEMP_RANGE_EDGES,
    position_edges: Sequence[float] = TEMP_POSITION_EDGES,
    asymmetry_edges: Sequence[float] = TEMP_ASYMMETRY_EDGES,
) -> dict[str, Column]:
    """Return `temperature_shape_features` plus binned range, mean position and asymmetry."""
    shape_features = temperature_shape_features()
    return shape_features | {
        "temp_range_bin": bin_index(shape_features["temp_range_c"], range_edges),
        "temp_mean_position_bin": bin_index(
            shape_features["temp_mean_position"], position_edges
        ),
        "temp_asymmetry_bin": bin_index(
            shape_features["temp_asymmetry"], asymmetry_edges
        ),
    }


def gust_factor(epsilon: float = 0.0) -> Column:
    """Return maximum wind / (mean wind + `epsilon`), or 1 where the ratio is undefined."""
    return safe_divide(F.col(MAX_WIND), F.col(MEAN_WIND) + epsilon, 1)


def wind_rain_features(
    peak_edges: Sequence[float] = PEAK_RAIN_EDGES,
) -> dict[str, Column]:
    """Return the gust factor, the 60- to 30-minute peak rainfall ratio, and a bin for each peak rainfall column."""
    return {
        "wind_gust_factor": gust_factor(),
        "rain_intensity_ratio": safe_divide(F.col(PEAK_60), F.col(PEAK_30), 1),
        **{
            f"{peak_col}_bin": bin_index(F.col(peak_col), peak_edges)
            for peak_col in PEAK_RAIN_COLUMNS
        },
    }


def interaction_features(columns: Collection[str] = ()) -> dict[str, Column]:
    """Return the wind-rain interaction, plus a weather interaction for each climate series in `columns`."""
    climate_interactions = {
        "oni_x_temp": ("oni", F.col(MEAN_TEMP)),
        "dmi_x_rainfall": ("dmi", F.col(PEAK_60)),
        "heat_index_proxy": ("rh", F.col(MEAN_TEMP)),
        "aqi_x_temp_range": ("aqi", F.col(MAX_TEMP) - F.col(MIN_TEMP)),
    }
    return {"wind_x_rain": F.col(MEAN_WIND) * F.col(PEAK_60)} | {
        name: F.col(series) * weather
        for name, (series, weather) in climate_interactions.items()
        if series in columns
    }
