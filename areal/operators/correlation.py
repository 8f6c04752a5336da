"""Pairwise Pearson and Spearman correlations between columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    stddev_pop,
    try_divide,
    when,
)

from areal.functions.columns import named_struct, coalesce_zero
from areal.operators.ordering import with_rank_counts


def compute_correlations(
    df: DataFrame, key_col: str, metrics: Sequence[str]
) -> DataFrame:
    """Return `metric_a`, `metric_b`, `pair_count`, `pearson` and `spearman` per pair of `metrics`.

    Each pair uses only the rows where both values are non-null. Ranks are computed over those rows,
    with ties assigned their average rank. A coefficient is null if either metric is constant over
    those rows. `key_col` must uniquely identify a row.
    """
    pairs = list(combinations(range(len(metrics)), 2))
    pair_array = array(*(named_struct(a=lit(a), b=lit(b)) for a, b in pairs))
    complete_pairs = (
        df.select(key_col, array(*metrics).alias("values"), inline(pair_array))
        .select(
            key_col,
            "a",
            "b",
            array(get("values", "a"), get("values", "b")).alias("both"),
        )
        .filter(isnotnull(get("both", 0)) & isnotnull(get("both", 1)))
    )
    exploded = complete_pairs.select(
        key_col, "a", "b", posexplode("both").alias("side", "value")
    )
    ranked = with_rank_counts(exploded, ["a", "b", "side"], "value").withColumn(
        "rank", col("below") + (col("tied") + 1) / 2
    )
    paired = ranked.groupBy("a", "b", key_col).agg(
        *(
            F.max(when(col("side") == side, col(name))).alias(f"{name}_{side}")
            for name in ("value", "rank")
            for side in (0, 1)
        )
    )
    correlations = paired.groupBy("a", "b").agg(
        count("*").alias("pair_count"),
        _pearson("value_0", "value_1").alias("pearson"),
        _pearson("rank_0", "rank_1").alias("spearman"),
    )
    metric_names = lit(list(metrics))
    all_pairs = df.sparkSession.range(1, numPartitions=1).select(inline(pair_array))
    return all_pairs.join(correlations, ["a", "b"], "left").select(
        get(metric_names, "a").alias("metric_a"),
        get(metric_names, "b").alias("metric_b"),
        coalesce_zero("pair_count"),
        "pearson",
        "spearman",
    )


def _pearson(x: str, y: str) -> Column:
    """Compute `corr`, but return null for a constant column instead of raising in ANSI mode."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), coefficient)
