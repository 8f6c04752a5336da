"""Rank, lag and top-N operations that avoid sorting a whole group in one task.

A window function processes each group in a single task. Here groups are range-partitioned into
slices. Windows run within each slice, and only one summary row per slice is combined across the
group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    lag,
    last,
    max_by,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from areal.functions.columns import ColumnOrName, named_struct
from areal.operators.lookup import join_lookup
from areal.sources.scratch import checkpoint


def with_range_slices(
    df: DataFrame, order: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition by `order` into similarly sized partitions and add their ID as `slice`.

    Range boundaries are sampled, so the result is checkpointed to give every consumer the same slices.
    """
    partitioned_df = (
        df.repartitionByRange(num_slices, *order)
        if num_slices
        else df.repartitionByRange(*order)
    )
    return checkpoint(partitioned_df.withColumn("slice", spark_partition_id()))


def with_previous(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the group's preceding row (null for the first).

    `by` must be non-null and `order` must be unique within each group.
    """
    sliced_df = with_range_slices(df, [*by, *order])
    values = struct(*columns)
    last_values_df = sliced_df.groupBy(*by, "slice").agg(
        max_by(values, struct(*order)).alias("closing")
    )
    group_window = Window.partitionBy(*by).orderBy("slice")
    lagged_df = last_values_df.select(
        *by, "slice", lag("closing").over(group_window).alias("carried")
    )
    slice_window = Window.partitionBy(*by, "slice").orderBy(*order)
    previous = coalesce(lag(values).over(slice_window), "carried")
    return sliced_df.join(lagged_df, [*by, "slice"]).select(
        *df.columns, previous.alias("previous")
    )


def with_nearest_values(
    df: DataFrame, by: Sequence[str], order: str, value_col: str
) -> DataFrame:
    """Add `before` and `after`, the forward fill and backward fill of `value_col` in each group.

    `by` must be non-null and `order` must be unique within each group.
    """
    sliced_df = with_range_slices(df, [*by, order])
    non_null_order = when(isnotnull(value_col), col(order))
    boundaries_df = sliced_df.groupBy(*by, "slice").agg(
        max_by(value_col, non_null_order).alias("before"),
        min_by(value_col, non_null_order).alias("after"),
    )
    fallback_exprs, fill_exprs = {}, {}
    for name, direction in (("before", asc), ("after", desc)):
        group_window = Window.partitionBy(*by).orderBy(direction("slice"))
        fallback_exprs[name] = last(name, True).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_window = Window.partitionBy(*by, "slice").orderBy(direction(order))
        fill_exprs[name] = coalesce(last(value_col, True).over(slice_window), name)
    return (
        sliced_df.join(boundaries_df.withColumns(fallback_exprs), [*by, "slice"])
        .withColumns(fill_exprs)
        .drop("slice")
    )


def compute_medians(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact `median` of each group. `by` and `value_col` must be non-null."""

    def value_at(position_sql: str) -> Column:
        return F.max(when(col("below") <= expr(position_sql), col(value_col)))

    median = (value_at("(in_all - 1) div 2") + value_at("in_all div 2")) / 2
    return (
        _compute_rank_counts(df, by, value_col).groupBy(*by).agg(median.alias("median"))
    )


def with_rank_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add per-group counts of lower values (`below`), equal values (`tied`) and all rows (`in_all`).

    `tied` includes the row itself. `by` and `value_col` must be non-null.
    """
    return join_lookup(df, _compute_rank_counts(df, by, value_col), [*by, value_col])


def _compute_rank_counts(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    counts_df = with_range_slices(
        df.groupBy(*by, value_col).agg(count("*").alias("tied")), [*by, value_col]
    )
    group_window = Window.partitionBy(*by)
    slice_sizes_df = counts_df.groupBy(*by, "slice").agg(F.sum("tied").alias("size"))
    offsets_df = slice_sizes_df.select(
        *by,
        "slice",
        (F.sum("size").over(group_window.orderBy("slice")) - col("size")).alias(
            "offset"
        ),
        F.sum("size").over(group_window).alias("in_all"),
    )
    running_count = F.sum("tied").over(
        Window.partitionBy(*by, "slice").orderBy(value_col)
    )
    return counts_df.join(offsets_df, [*by, "slice"]).select(
        *by,
        value_col,
        (col("offset") + running_count - col("tied")).alias("below"),
        "tied",
        "in_all",
    )


def with_score_rank(
    df: DataFrame, score_col: str, rank_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the rank by descending `score_col`. Ties share a rank and null scores get a null rank.

    Intended for rounded, low-cardinality scores, as it collects one count per distinct score (at
    most 1,001 for 0 to 100 in steps of 0.1). For other values use `with_rank_counts`.
    """
    counts_df = df.filter(isnotnull(score_col)).groupBy(*by, score_col).count()
    sorted_counts = sort_array(collect_list(struct(score_col, "count")), asc=False)
    rank = expr(
        "aggregate(slice(scale.count, 1, pos), 1L, (rank, ahead) -> rank + ahead)"
    )
    ranks_df = (
        counts_df.groupBy(*by)
        .agg(sorted_counts.alias("scale"))
        .select("*", posexplode(f"scale.{score_col}").alias("pos", score_col))
        .select(*by, score_col, rank.alias(rank_col))
    )
    return df.join(ranks_df, [*by, score_col], "left").select(*df.columns, rank_col)


def get_top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first `n` rows in ascending `order`, with a leading 1-based `list_position`.

    Nulls sort first. Negate a numeric column to get its highest values.
    """
    entry = named_struct(order=struct(*order), row=struct("*"))
    top_df = (
        df.orderBy(*order).limit(n).agg(sort_array(collect_list(entry)).alias("top"))
    )
    exploded_df = top_df.select(posexplode("top.row"))
    return exploded_df.select((col("pos") + 1).alias("list_position"), "col.*")
