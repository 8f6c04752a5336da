"""Min-max scaling with ranges that can be fitted on one dataset, stored and applied to another."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, isnotnull, try_divide, when, zip_with

from areal.functions.columns import evaluate_once, named_struct
from areal.functions.exact import as_decimal, rounded_ratio
from areal.operators.lookup import with_scalar_columns


@dataclass(frozen=True)
class Scale:
    """Scaling configuration that maps the minimum of `column` to 0, or the maximum if `inverted`."""

    column: str
    inverted: bool = False


def fit_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with `<column>_min` and `<column>_max` for each of `columns`."""
    return df.agg(
        *(F.min(name).alias(f"{name}_min") for name in columns),
        *(F.max(name).alias(f"{name}_max") for name in columns),
    )


def with_scaled_columns(
    df: DataFrame,
    ranges_df: DataFrame,
    scales: Mapping[str, Scale],
    top: int = 1,
    places: int = 6,
) -> DataFrame:
    """Add a column scaled to [0, `top`] per entry in `scales`, using `ranges_df` from `fit_ranges`.

    Constant columns map to the midpoint. Nulls are preserved, and values outside the fitted range
    are not clipped.
    """

    def scale_value(value: Column, params: Column) -> Column:
        exact = rounded_ratio(
            (as_decimal(value) - params.exact_start) * top, params.exact_span, places
        )
        estimate = F.round(try_divide(value - params.start, params.span) * top, places)
        is_constant = isnotnull(value) & (params.span == 0)
        # Decimals only resolve rounding ties; fall back to doubles where they lack the precision.
        scaled = when(F.abs(exact - estimate) < 1.5 * 10**-places, exact).otherwise(
            estimate
        )
        return when(is_constant, top / 2).otherwise(scaled)

    # Share one lambda across columns: per-column copies would generate too much code for the JVM to compile.
    params_df = ranges_df.select(
        array(*map(_scale_params, scales.values())).alias("axes")
    )
    values = array(*(scale.column for scale in scales.values()))
    return (
        with_scalar_columns(df, params_df)
        .select(
            *df.columns, evaluate_once(scaled=zip_with(values, "axes", scale_value))
        )
        .select(
            *df.columns,
            *(get("scaled", i).alias(name) for i, name in enumerate(scales)),
        )
    )


def _scale_params(scale: Scale) -> Column:
    """Return a struct of the scale's start and signed span, as both doubles and decimals."""
    min_value = col(f"{scale.column}_min")
    max_value = col(f"{scale.column}_max")
    start, end = (max_value, min_value) if scale.inverted else (min_value, max_value)
    exact_start = as_decimal(start)
    return named_struct(
        start=start,
        span=end - start,
        exact_start=exact_start,
        exact_span=as_decimal(end) - exact_start,
    )
