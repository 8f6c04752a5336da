"""Single-pass data profiling and data quality checks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from areal.functions.columns import ColumnOrName
from areal.functions.exact import rounded_ratio

# Limits a quantile's rank error to 1/10,000 of the row count.
_QUANTILE_ACCURACY = 10_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled(label_col: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, adding each one's label as the leading column `label_col`."""
    return union_by_name(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def aggregate_with_grand_total(
    df: DataFrame, key_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `key_col` and add a grand total row flagged `is_total`, even for empty input.

    A rollup of an empty DataFrame has no total row, so an all-null placeholder row is added to the
    total group only. The aggregates must ignore it: count a column, not `*`.
    """
    expanded_df = df.withColumn("is_total", explode(lit([False, True])))
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_total")
    )
    return (
        expanded_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("is_total", when(~col("is_total"), col(key_col)).alias(key_col))
        .agg(*aggregates)
    )


def approx_quantiles(column: ColumnOrName, probabilities: Sequence[float]) -> Column:
    """Return an aggregate expression for an array of approximate quantiles, without interpolation."""
    return percentile_approx(column, list(probabilities), _QUANTILE_ACCURACY)


def compute_null_rates(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return `column_name`, `row_count`, `null_count` and `null_pct` for each column.

    If `weight_col` is given, it holds the number of times each row is counted.
    """
    weight = col(weight_col) if weight_col else lit(1)
    counts_df = df.agg(
        zeroifnull(F.sum(weight)).alias("row_count"),
        *(
            zeroifnull(F.sum(when(isnull(name), weight))).alias(name)
            for name in columns
        ),
    )
    return counts_df.unpivot(
        "row_count", list(columns), "column_name", "null_count"
    ).select(
        "column_name",
        "row_count",
        "null_count",
        rounded_ratio(col("null_count") * 100, "row_count", 2).alias("null_pct"),
    )


def check_rules(df: DataFrame, **rules: Column) -> DataFrame:
    """Evaluate each rule and return its `rule_name`, `checked_rows`, `violations` and `passed`.

    As with an SQL check constraint, a row violates a rule only if the rule is false, not null.
    """
    counts_df = df.agg(
        count("*").alias("checked_rows"),
        *(count_if(~rule).alias(name) for name, rule in rules.items()),
    )
    return _format_rule_results(
        counts_df.unpivot("checked_rows", list(rules), "rule_name", "violations")
    )


def check_unique_key(
    df: DataFrame, key_cols: Sequence[str], rule_name: str
) -> DataFrame:
    """Check that `key_cols` form a unique key and return one row in the `check_rules` schema."""
    key_count = col("count")
    counts_df = df.groupBy(*key_cols).count()
    return _format_rule_results(
        counts_df.agg(
            lit(rule_name).alias("rule_name"),
            zeroifnull(F.sum(key_count)).alias("checked_rows"),
            zeroifnull(F.sum(when(key_count > 1, key_count))).alias("violations"),
        )
    )


def _format_rule_results(counts_df: DataFrame) -> DataFrame:
    passed = (col("violations") == 0).alias("passed")
    return counts_df.select("rule_name", "checked_rows", "violations", passed)


def find_duplicate_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return `key_value`, `row_count` and `version_count` for each duplicated non-null key.

    `version_count` is the number of distinct rows, so it is 1 for exact duplicates. Rows are
    compared by a 128-bit hash so that only the hash and the key are shuffled.
    """
    # The hash ignores nulls and nested array boundaries, so include null flags and array sizes.
    hash_inputs = [*df.columns, *map(isnull, df.columns)]
    nested_array_cols = (
        name for name, dtype in df.dtypes if dtype.startswith("array<array")
    )
    hash_inputs += (transform(name, array_size) for name in nested_array_cols)
    hashes = (
        xxhash64(lit(salt), *hash_inputs).alias(f"hash_{salt}") for salt in (1, 2)
    )
    hashed_df = df.select(key.alias("key_value"), *hashes).filter(
        isnotnull("key_value")
    )
    versions_df = hashed_df.groupBy(*hashed_df.columns).agg(count("*").alias("copies"))
    return (
        versions_df.groupBy("key_value")
        .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
    )
