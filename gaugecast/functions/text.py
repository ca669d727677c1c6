"""Expressions for strict CSV parsing and for building forecast export ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugecast.functions.numeric import finite_or_null

# Strings that stations use to represent missing values.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Possessive quantifiers let fields of any length match without backtracking.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CSV_LINE_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted fields, or null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(
        line.rlike(_CSV_LINE_PATTERN), F.transform(raw_fields, unquote)
    )


def parse_iso_date(text: Column) -> Column:
    """Parse `text` as a yyyy-MM-dd date, returning null for any other input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a finite number with optional sign and exponent, returning null for any other input."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def build_export_id() -> Column:
    """Build the station-day export id, e.g. `höhe_north_2015_03_05` for `Höhe_North` on 2015-03-05."""
    return F.concat(F.lower("location"), F.date_format("date", "_yyyy_MM_dd"))
