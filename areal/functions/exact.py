"""Sums, means and ratios using exact decimal arithmetic, rounded half away from zero.

Floating-point sums depend on the order of addition, so a mean on a rounding boundary could round
differently between runs. These functions compute in decimals and return doubles. Values of
magnitude 2**53 or more are already inexact and have no fractional part, so they are summed
separately as doubles to preserve the precision of the other values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, try_divide, when, zeroifnull

from areal.functions.columns import ColumnOrName, as_column

# A scale of 12 is enough for any amount or measure and discards floating-point noise.
_DECIMAL_TYPE = "decimal(28,12)"
_SUM_DECIMAL_TYPE = "decimal(38,12)"
_LARGEST_EXACT_INTEGER = 2**53


def as_decimal(value: ColumnOrName) -> Column:
    """Cast a double back to its original decimal value, to 12 places; null on overflow."""
    return as_column(value).try_cast(_DECIMAL_TYPE)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide two integers or decimals, rounding only once; null if the denominator is 0."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    estimate = try_divide(numerator.cast("double"), denominator)
    # Rounding depends only on the first dropped digit, so truncating division is safe.
    scale = 10 ** (places + 1)
    scaled_ratio = call_function("div", numerator * scale, denominator)
    in_range = F.abs(estimate) < _LARGEST_EXACT_INTEGER / scale
    return when(in_range, F.round(scaled_ratio, -1) / scale).otherwise(
        F.round(estimate, places)
    )


def _sums_by_magnitude(value: ColumnOrName) -> tuple[Column, Column]:
    """Aggregate values below 2**53 in magnitude to a decimal sum and the rest to a double sum."""
    value = as_column(value)
    is_large = F.abs(value) >= _LARGEST_EXACT_INTEGER
    decimal_value = when(is_large, 0).otherwise(value).cast(_SUM_DECIMAL_TYPE)
    return F.sum(decimal_value), zeroifnull(F.sum(when(is_large, value)))


def exact_sum(value: ColumnOrName) -> Column:
    """Sum a group's values, accumulating residuals beyond 12 places separately to preserve them."""
    decimal_sum, large_sum = _sums_by_magnitude(value)
    residual = as_column(value) - as_decimal(value).cast("double")
    return large_sum + decimal_sum.cast("double") + zeroifnull(F.sum(residual))


def rounded_sum(value: ColumnOrName, places: int) -> Column:
    """Return the rounded sum of a group's non-null values, or null if there are none."""
    decimal_sum, large_sum = _sums_by_magnitude(value)
    return large_sum + F.round(decimal_sum, places).cast("double")


def rounded_mean(value: ColumnOrName, places: int) -> Column:
    """Return the rounded mean of a group's non-null values, or null if there are none."""
    (decimal_sum, large_sum), count = _sums_by_magnitude(value), F.count(value)
    double_mean = F.round(
        try_divide(large_sum + decimal_sum.cast("double"), count), places
    )
    return when(large_sum == 0, rounded_ratio(decimal_sum, count, places)).otherwise(
        double_mean
    )
