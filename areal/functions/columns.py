"""Helpers for referencing and aliasing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def coalesce_zero(col_name: str) -> Column:
    """Replace nulls with zero, keeping the column name."""
    return coalesce(col_name, lit(0)).alias(col_name)


def evaluate_once(**fields: ColumnOrName) -> Column:
    """Project expensive `fields` so that downstream steps do not recompute them.

    Catalyst inlines projected expressions into pushed-down filters and into lambdas, where they
    run once per element. Wrapping them in a single-row generator prevents both.
    """
    return inline(array(named_struct(**fields)))
