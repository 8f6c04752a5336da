"""Helpers for comparing query results regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime

import pytest
from pyspark.sql import DataFrame


def with_query_result(query):
    """Parametrize a test's `result` fixture with the given query."""
    return pytest.mark.parametrize("result", [query], indirect=True)


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def assert_same_rows(actual, expected, approx_columns=(), tolerance=1e-9):
    """Assert that rows match in any order: `approx_columns` within `tolerance`, others exactly."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert (
        actual[0].keys() == expected[0].keys()
    ), f"{list(actual[0])} vs {list(expected[0])}"
    columns = sorted(actual[0], key=lambda name: name in approx_columns)

    def sort_key(row):
        return [(row[name] is None, _strip_timezone(row[name])) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        for name in columns:
            a = _strip_timezone(actual_row[name])
            b = _strip_timezone(expected_row[name])
            if name in approx_columns and None not in (a, b):
                is_match = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            else:
                is_match = a == b
            assert (
                is_match
            ), f"{name} is {a!r} instead of {b!r}:\n{actual_row}\n{expected_row}"


def index_by_key(result, *key):
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(result)
    index = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(index) == len(rows), f"{key} repeats"
    return index


def group_by_key(rows, key_func):
    groups = {}
    for row in rows:
        groups.setdefault(key_func(row), []).append(row)
    return groups


def select_columns(row, *columns):
    return {name: row[name] for name in columns}


def assert_quantile(actual, values, quantile):
    """Assert that `actual` is in `values` and its rank approximately matches `quantile`."""
    min_rank = sum(v < actual for v in values) + 1
    max_rank = sum(v <= actual for v in values)
    tolerance = 0.001 * len(values) + 1
    assert min_rank <= max_rank, f"{actual} is none of the values"
    assert (
        min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    ), f"{actual} is misplaced"


def get_executed_plan(df):
    """Execute `df` and return its final physical plan as text."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_shuffled_rows(df):
    """Execute `df` and return the total number of shuffle records written."""

    def count_written(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_written(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_written(node.plan())
        count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return count + sum(
            count_written(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_written(df._jdf.queryExecution().executedPlan())
