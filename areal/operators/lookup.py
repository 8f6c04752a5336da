"""Helpers for joining lookup tables to large DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, struct

_LARGEST_BROADCAST_BYTES = 64 << 20

# Estimated size in a join's hash table of a row with a few key and numeric columns.
NARROW_ROW_BYTES = 128


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str] | Column
) -> DataFrame:
    """Left-join `lookup_df` to `rows`, which may be arbitrarily skewed on the join key.

    Spark broadcasts the lookup if it is below the broadcast threshold. Otherwise adaptive query
    execution (AQE) splits skewed partitions, but only when both sides come directly from a
    shuffle. A lookup that was just grouped by the join key would not, hence the rebalance hint.
    """
    return rows.join(lookup_df.hint("rebalance"), on, "left")


def fits_broadcast(df: DataFrame, size_bytes: int) -> bool:
    """Return whether the session allows broadcast joins and `size_bytes` is within the limit."""
    broadcast_enabled = (
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    )
    return broadcast_enabled and size_bytes <= _LARGEST_BROADCAST_BYTES


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` can be broadcast, otherwise a sort-merge join hint.

    Spark's own size estimate is far too low after an explode and far too high after dropping a
    large payload column.
    """
    return broadcast(df) if fits_broadcast(df, size_bytes) else df.hint("merge")


def filter_by_verdict(
    rows: DataFrame, verdicts_df: DataFrame, key: str, condition: Column, count: int
) -> DataFrame:
    """Filter the large DataFrame `rows` to keys whose verdict satisfies `condition`.

    `verdicts_df` must have one row for each of the `count` keys. If that is too many to broadcast,
    the matching keys (semi join) or non-matching keys (anti join) may still be few enough.
    """
    filter_df = verdicts_df.filter(condition)
    join_type = "semi"
    if count * NARROW_ROW_BYTES > _LARGEST_BROADCAST_BYTES:
        match_count = filter_df.count()
        if 2 * match_count > count:
            filter_df = verdicts_df.filter(~condition)
            join_type = "anti"
        count = min(match_count, count - match_count)
    return rows.join(
        with_join_hint(filter_df.select(key), count * NARROW_ROW_BYTES), key, join_type
    )


def repartition_for_compute(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by `key` with an explicit partition count before a CPU-intensive step.

    AQE sizes partitions by bytes and would otherwise coalesce them into a few long-running tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *key
    )


def with_scalar_columns(rows: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row using a scalar subquery."""
    constants = single_row_df.select(struct("*")).scalar()
    return rows.withColumn("constants", constants).select(*rows.columns, "constants.*")
