"""Column names and input table schemas."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STATION_DAY_KEY = ["location", "date"]

RAIN = "daily_rainfall_total_mm"
MEAN_TEMP = "mean_temperature_c"
MAX_TEMP = "maximum_temperature_c"
MIN_TEMP = "minimum_temperature_c"
MEAN_WIND = "mean_wind_speed_kmh"
MAX_WIND = "max_wind_speed_kmh"
PEAK_30 = "highest_30_min_rainfall_mm"
PEAK_60 = "highest_60_min_rainfall_mm"
PEAK_120 = "highest_120_min_rainfall_mm"

TEMP_AND_WIND_COLUMNS = (MEAN_TEMP, MAX_TEMP, MIN_TEMP, MEAN_WIND, MAX_WIND)
PEAK_RAIN_COLUMNS = (PEAK_30, PEAK_60, PEAK_120)
WEATHER_COLUMNS = (*TEMP_AND_WIND_COLUMNS, *PEAK_RAIN_COLUMNS)
MEASURE_COLUMNS = (RAIN, *WEATHER_COLUMNS)
CLIMATE_SERIES = ("oni", "dmi", "rh", "aqi")
FREE_TEXT_COLUMNS = ("remark", "content", "file_name", "nearby")

# The rainfall label used for training and evaluation, and the threshold above which a day is wet.
LABEL = "y_true"
WET_THRESHOLD_MM = 1.0


def quoted(name: str) -> str:
    """Quote a column name for Spark, since it may contain dots or backticks."""
    return f"`{name.replace('`', '``')}`"


@dataclass(frozen=True)
class PanelSpec:
    """Column names of a daily panel. Operators that accept a spec work on any panel and default to weather.

    The `entity` column can be any groupable type. The `target` and `measures` columns are DOUBLE.
    """

    entity: str
    date: str
    target: str
    measures: Sequence[str] = ()

    def __post_init__(self):
        names = [name.lower() for name in (*self.key, *self.values)]
        if len(set(names)) < len(names):
            raise ValueError(f"{self} names a column twice.")

    @property
    def key(self) -> list[str]:
        return [self.entity, self.date]

    @property
    def values(self) -> list[str]:
        return [self.target, *self.measures]


WEATHER_PANEL_SPEC = PanelSpec(*STATION_DAY_KEY, RAIN, WEATHER_COLUMNS)


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _double_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DoubleType())


_STATION_DAY_FIELDS = {"date": DateType(), "location": StringType()}

SCHEMAS = {
    "observations": _build_schema(
        report_id=LongType(),
        **_STATION_DAY_FIELDS,
        **_double_fields(*MEASURE_COLUMNS),
        received_at=TimestampNTZType(),
        remark=StringType(),
    ),
    "future_observations": _build_schema(
        report_id=LongType(),
        **_STATION_DAY_FIELDS,
        **_double_fields(*WEATHER_COLUMNS),
        received_at=TimestampNTZType(),
    ),
    "ground_truth": _build_schema(**_STATION_DAY_FIELDS, **_double_fields(RAIN)),
    "forecast_log": _build_schema(
        forecast_id=LongType(),
        **_STATION_DAY_FIELDS,
        **_double_fields("p_wet", "pred_a", "pred_b", "pred_ens", LABEL),
    ),
    "stations": _build_schema(
        location=StringType(), network=StringType(), nearby=ArrayType(StringType())
    ),
    "station_files": _build_schema(
        file_id=LongType(),
        file_name=StringType(),
        received_at=TimestampNTZType(),
        content=StringType(),
    ),
    "external_series": _build_schema(
        date=DateType(), **_double_fields(*CLIMATE_SERIES)
    ),
}


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the `names` that are columns of `df`, preserving their order."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def get_double_columns(df: DataFrame) -> list[str]:
    """Return the names of the DOUBLE columns in `df`."""
    return [name for name, dtype in df.dtypes if dtype == "double"]
