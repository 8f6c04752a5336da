"""JSON parsing for columns in which each value is an entire saved API response."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    sha2,
    substr,
    to_json,
    transform,
    when,
)

from areal.functions.columns import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json_array(body: ColumnOrName, element_type: str) -> Column:
    """Parse the body as exactly one JSON array of `element_type`, or return null.

    On its own, `from_json` accepts an object in place of an array and ignores trailing content.
    The body is therefore parsed as the first item of an outer array, followed by a sentinel of
    nulls and empty arrays. The sentinel is derived from the body's hash, so a body that closes
    the outer array early cannot forge it.
    """
    digest = sha2(body, 256)
    sentinel = regexp_replace(
        regexp_replace(digest, "[89a-f]", ",[]"), "[0-7]", ",null"
    )

    def parse_with_sentinel(sentinel: Column) -> Column:
        def validate(items: Column) -> Column:
            elements = get(items, 0)
            trailing = F.slice(items, 2, array_size(items))
            sentinel_matches = to_json(trailing) == concat(
                lit("["), substr(sentinel, lit(2)), lit("]")
            )
            return when(sentinel_matches & forall(elements, isnotnull), elements)

        wrapped = concat(lit("["), body, sentinel, lit("]"))
        return _bind_once(
            from_json(wrapped, f"array<array<{element_type}>>", _STRICT_JSON_OPTIONS),
            validate,
        )

    return _bind_once(sentinel, parse_with_sentinel)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of how often it is referenced."""
    return get(transform(array(value), func), 0)
