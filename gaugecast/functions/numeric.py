"""Null-preserving numeric expressions that work with ANSI mode on or off."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def clip_lower(value: Column, lower_bound: float = 0.0) -> Column:
    """Clip `value` to a minimum of `lower_bound`. Unlike `greatest`, this preserves nulls."""
    return F.when(value < lower_bound, float(lower_bound)).otherwise(value)


def safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    """Return the quotient, or `default` if either operand is null or the quotient is not finite."""
    return F.coalesce(
        finite_or_null(F.try_divide(numerator, denominator)), F.lit(float(default))
    )


def bin_index(
    value: Column, edges: Sequence[float], include_lowest: bool = True
) -> Column:
    """Return the zero-based bin index of `value` for ascending `edges`, or null if it is out of range.

    Bins are right-closed, which is why MLlib's left-closed `Bucketizer` is not used.
    """
    index = F.when(value < edges[0] if include_lowest else value <= edges[0], None)
    for position, upper in enumerate(edges[1:]):
        index = index.when(value <= upper, position)
    return index


def array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty. The array must not contain nulls."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def is_non_constant(value: Column) -> Column:
    """Aggregate function: return whether the group has more than one distinct value.

    Variance is unreliable for this check because merging partial means introduces floating-point error.
    """
    return F.min(value) < F.max(value)


def pearson_corr(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either column is constant."""
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.when(F.abs(r) > 1, F.signum(r)).otherwise(r),
    )


def root_mean_square(value: Column) -> Column:
    """Aggregate function: return the root mean square of the non-null values."""
    return F.sqrt(F.avg(value * value))
