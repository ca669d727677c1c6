"""Features derived from the `date` column."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# (column prefix, calendar part, period) for each cycle. Periods are not adjusted for leap or 53-week years.
CYCLICAL_FEATURES = (
    ("month", "month", 12),
    ("dow", "day_of_week", 7),
    ("doy", "day_of_year", 365),
    ("woy", "week_of_year", 52),
)
PEAK_RAIN_MONTHS = (10, 11, 12, 1)
TREND_STEEPNESS = 10


def calendar_features() -> dict[str, Column]:
    """Return calendar parts (Monday is 0, ISO weeks), their sine/cosine encodings, and season features."""
    date = F.col("date")
    features = {
        "year": F.year(date),
        "month": F.month(date),
        "day_of_week": F.weekday(date),
        "day_of_year": F.dayofyear(date),
        "week_of_year": F.weekofyear(date),
    }
    for prefix, part, period in CYCLICAL_FEATURES:
        angle = features[part] * math.tau / period
        features |= {f"{prefix}_sin": F.sin(angle), f"{prefix}_cos": F.cos(angle)}
    return features | {
        "season": F.floor(features["month"] % 12 / 3).cast("int"),
        "season_intensity": (features["doy_sin"] + features["doy_cos"]) / 2,
        "is_peak_rain_season": features["month"].isin(*PEAK_RAIN_MONTHS).cast("int"),
    }


def time_sigmoid(
    start_date: Column, end_date: Column, span_padding: float = 0.0
) -> Column:
    """Return a sigmoid trend that rises from about 0 at `start_date` to about 1 at `end_date`.

    `span_padding` adds days to the span. Without it, the result is null when the two dates are equal.
    """
    progress = F.try_divide(
        F.datediff("date", start_date), F.datediff(end_date, start_date) + span_padding
    )
    return 1 / (1 + F.exp(TREND_STEEPNESS * (0.5 - progress)))
