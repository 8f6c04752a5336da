"""Tests for ordering, lookup and profiling operators, with a focus on skewed keys."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from areal.operators import ordering, profiling
from areal.operators.fuzzy import fuzzy_match_names
from areal.operators.lookup import join_lookup, filter_by_verdict, with_join_hint
from areal.operators.records import explode_records, has_oversized_files
from areal.operators.scaling import Scale, fit_ranges, with_scaled_columns
from areal.plans.parcels.features import labelled_records
from areal.plans.parcels.ingest import SOURCE_COLUMNS, parcel_snapshot
from areal.sources.tables import load
from tests.support.compare import get_executed_plan, group_by_key
from tests.support.plain_jobs import capped_edit_distance


@pytest.fixture
def many_slices(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_skewed_group_is_range_partitioned_and_preserves_order(spark, many_slices):
    rows = [("hot", seq, None if seq % 7 == 0 else seq) for seq in range(300)] + [
        ("rare", 0, 5)
    ]
    df = spark.createDataFrame(rows, "key string, turn int, value int")
    slice_sizes = (
        ordering.with_range_slices(df, ["key", "turn"])
        .groupBy("slice")
        .count()
        .collect()
    )
    assert max(size for _, size in slice_sizes) < 100

    result = ordering.with_previous(df, ["key"], ["turn"], ["value"]).collect()
    assert len(result) == len(rows)
    for _, seq, _, previous in result:
        assert previous == (rows[seq - 1][2:] if seq else None)


def test_rank_counts_across_slices(spark, many_slices):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), rng.choice([0.0, rng.randint(-40, 40) / 4]))
        for _ in range(400)
    ]
    result = ordering.with_rank_counts(
        spark.createDataFrame(rows, ["key", "value"]), ["key"], "value"
    )
    assert result.count() == len(rows)
    for key, value, *rank_counts in result.collect():
        group_values = [other for group, other in rows if group == key]
        assert rank_counts == [
            sum(other < value for other in group_values),
            group_values.count(value),
            len(group_values),
        ]


def test_medians_and_nearest_values_across_slices(spark, many_slices):
    rows = [
        ("a", seq, float(seq) if seq in (7, 8, 150, 290) else None)
        for seq in range(300)
    ]
    df = spark.createDataFrame(
        [*rows, ("b", 0, None), ("c", 0, 1.0)], ["key", "turn", "value"]
    )
    assert dict(ordering.compute_medians(df.dropna(), ["key"], "value").collect()) == {
        "a": 79,
        "c": 1,
    }

    result = ordering.with_nearest_values(df, ["key"], "turn", "value").collect()
    assert len(result) == len(rows) + 2
    for key, seq, value, *nearest in result:
        before = max(
            (known for known in (7, 8, 150, 290) if known <= seq), default=None
        )
        after = min((known for known in (7, 8, 150, 290) if known >= seq), default=None)
        assert nearest == ([before, after] if key == "a" else [value, value])


def test_ties_share_a_rank_and_nulls_are_unranked(spark):
    scores = spark.createDataFrame(
        [(9.0,), (5.0,), (5.0,), (1.0,), (None,)], "score double"
    )
    ranks = ordering.with_score_rank(scores, "score", "rank")
    assert dict(ranks.collect()) == {9.0: 1, 5.0: 2, 1.0: 4, None: None}


@pytest.fixture
def large_joins(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, large_joins):
    skewed_df = spark.range(90_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id)"
    )
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    assert "skew=true" in get_executed_plan(join_lookup(skewed_df, lookup_df, "key"))


def test_skewed_neighborhood_and_skewed_or_null_handle_use_skew_join(
    spark, awkward_data, large_joins
):
    skewed_key = expr("CASE id % 3 WHEN 0 THEN '1' WHEN 1 THEN string(id) END")
    columns = dict.fromkeys(SOURCE_COLUMNS, F.hash("id").cast("string"))
    columns |= {"handle": skewed_key, "nbrhd": skewed_key}
    records = spark.range(90_000, numPartitions=6).withColumns(columns)
    for job, table_name in (
        (labelled_records, "neighborhoods"),
        (parcel_snapshot, "parcel_shapes"),
    ):
        assert "skew=true" in get_executed_plan(
            job(records, load(spark, awkward_data.path, table_name))
        )


@pytest.mark.parametrize("rule", ["id < 3", "id >= 3"])
def test_filter_by_verdict_broadcasts_smaller_key_set(spark, rule):
    large_df = spark.range(1_000_000)
    result = filter_by_verdict(large_df, large_df, "id", expr(rule), 1_000_000).agg(
        F.sum("id")
    )
    assert "SortMergeJoin" not in get_executed_plan(result)
    assert result.first() == large_df.filter(rule).agg(F.sum("id")).first()


@pytest.mark.parametrize(
    ("size", "join"), [(1000, "BroadcastHashJoin"), (10**9, "SortMergeJoin")]
)
def test_join_hint_broadcasts_only_when_measured_size_is_small(spark, size, join):
    assert join in get_executed_plan(
        spark.range(9).join(with_join_hint(spark.range(9), size), "id")
    )


def test_oversized_file_is_split_across_tasks_and_preserves_record_positions(
    spark, many_slices
):
    sizes = {"giant": 40_000, "small": 3}
    file_rows = [
        (name, size, "\n".join(map(str, range(-1, size))))
        for name, size in sizes.items()
    ]
    files_df = spark.createDataFrame(file_rows, ["name", "size", "text"])
    assert files_df.agg(has_oversized_files(spark, "size")).first()[0]
    assert (
        not files_df.filter("name = 'small'")
        .agg(has_oversized_files(spark, "size"))
        .first()[0]
    )

    records = (
        explode_records(files_df, ["name"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        (name, n, [str(n)]) for name, size in sizes.items() for n in range(size)
    ]
    assert sorted((row.name, row.position, row.fields) for row in records) == expected
    assert len({row.task for row in records}) > 3


def test_duplicate_key_versions_differ_by_null_position_and_nested_array_boundaries(
    spark,
):
    rows = [
        ("k", "x", None, [[1], [2]]),
        ("k", None, "x", [[1], [2]]),
        ("k", None, "x", [[1, 2]]),
    ]
    rows += [rows[0], ("once", "", "", []), (None, "", "", []), (None, "", "", [])]
    df = spark.createDataFrame(
        rows, "key string, a string, b string, c array<array<int>>"
    )
    assert profiling.find_duplicate_keys(df, col("key")).collect() == [("k", 4, 3)]


def test_fuzzy_match_agrees_with_brute_force_for_all_short_words(spark):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in product("a𝔸", repeat=length)
    ]
    names = [
        (word, f"name {index}")
        for index, word in enumerate(Random(2).choices(words, k=14))
    ]
    result = fuzzy_match_names(
        spark.createDataFrame([(word,) for word in words], ["text"]),
        spark.createDataFrame(names, ["text", "name"]),
    )
    expected = []
    for word in words:
        distance, matches = min(
            group_by_key(
                names, lambda name, w=word: capped_edit_distance(w, name[0])
            ).items()
        )
        if distance < 2:
            expected.append(
                (word, distance, len(matches), min(name for _, name in matches))
            )
    assert sorted(result.collect()) == sorted(expected)


def test_scaling_of_varying_constant_and_all_null_columns(spark):
    rows = [(0.0, 7.0, None), (0.0015, 7.0, None), (1.0, None, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    scales = {f"{name}_score": Scale(name, inverted=True) for name in "abc"}
    scored = with_scaled_columns(
        df, fit_ranges(df, "abc"), scales, top=100, places=1
    ).select(*scales)
    assert scored.collect() == [
        (100.0, 50.0, None),
        (99.9, 50.0, None),
        (0.0, None, None),
    ]


def test_scaling_handles_extreme_magnitudes(spark):
    rows = [(0.0, 0.0), (1.4e-12, 1.4e30), (5.6e-12, 5.6e30)]
    df = spark.createDataFrame(rows, "a double, b double")
    scales = {f"{name}_scaled": Scale(name) for name in "ab"}
    scaled = with_scaled_columns(df, fit_ranges(df, "ab"), scales).select(*scales)
    assert scaled.collect() == [(0, 0), (0.25, 0.25), (1, 1)]


def test_rules_count_violations_but_not_nulls(spark):
    df = spark.createDataFrame(
        [(None, 0.5), (None, 2.0), ("a", None)], "key string, share double"
    )
    range_check = profiling.check_rules(df, in_range=col("share").between(0, 1))
    assert range_check.collect() == [("in_range", 3, 1, False)]
    assert profiling.check_unique_key(df, ["key"], "unique").collect() == [
        ("unique", 3, 2, False)
    ]


def test_grand_total_is_distinct_from_null_key_and_present_for_empty_input(spark):
    df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, value int")
    totals = profiling.aggregate_with_grand_total(df, "key", count("value"))
    assert set(totals.collect()) == {(False, None, 1), (False, "a", 1), (True, None, 2)}
    empty_totals = profiling.aggregate_with_grand_total(
        df.limit(0), "key", count("value")
    )
    assert empty_totals.collect() == [(True, None, 0)]
