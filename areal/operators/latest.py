"""Deduplication to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from areal.functions.columns import ColumnOrName


def get_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest.

    Columns named in `aggregates` are replaced by that aggregate over all rows for the key. Partial
    aggregation keeps one row per key in each task before the shuffle, so skewed keys are cheap.
    """
    value_cols = [
        name for name in df.columns if name not in key_cols and name not in aggregates
    ]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("winner"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
    return latest_df.select(*key_cols, "winner.*", *aggregates).select(*df.columns)
