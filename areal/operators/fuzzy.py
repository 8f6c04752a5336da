"""Fuzzy name matching within edit distance 1, using an equi-join instead of pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    expr,
    inline,
    length,
    lit,
    struct,
    transform,
)

from areal.functions.columns import named_struct

# Join key kinds. For a substitution, the kind is the 1-based position of the changed character.
_EQUAL = 0
_TEXT_IS_LONGER = -1
_NAME_IS_LONGER = -2


def fuzzy_match_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Match each distinct `text` in `texts` against `names` (`text`, `name`).

    Returns the texts within one insertion, deletion or substitution of a name's text, with the
    minimum `edit_distance`, the `candidate_count` at that distance and the smallest `name` among
    those candidates. A text and a name one edit apart share exactly one join key, so names are
    pre-aggregated by key, which avoids join fan-out when many names are similar.
    """
    max_name_length = names.agg(F.max(length("text"))).scalar()
    text_keys = (
        texts.select("text")
        .filter(length("text") <= max_name_length + 1)
        .distinct()
        .select(
            "text",
            inline(_build_join_keys(shortened=_TEXT_IS_LONGER, whole=_NAME_IS_LONGER)),
        )
    )
    name_keys = (
        names.select(
            "name",
            inline(_build_join_keys(shortened=_NAME_IS_LONGER, whole=_TEXT_IS_LONGER)),
        )
        .groupBy("kind", "rest")
        .agg(count("*").alias("names"), F.min("name").alias("name"))
    )
    distance = (col("kind") != _EQUAL).cast("int").alias("edit_distance")
    matches_by_distance = (
        text_keys.join(name_keys, ["kind", "rest"])
        .groupBy("text", distance)
        .agg(F.sum("names").alias("candidate_count"), F.min("name").alias("name"))
    )
    closest = F.min(struct("edit_distance", "candidate_count", "name")).alias("closest")
    return matches_by_distance.groupBy("text").agg(closest).select("text", "closest.*")


def _build_join_keys(shortened: int, whole: int) -> Column:
    """Build the exact-match, insertion, substitution and deletion join keys for `text`.

    `shortened` is the key kind for the text with one character deleted. `whole` is the kind for
    the unmodified text when matched against a longer string.
    """
    deletions = expr("""
        transform(
            array_repeat(0, length(text)),
            (unused, i) -> concat(substr(text, 1, i), substr(text, i + 2)))""")
    return concat(
        array(*(named_struct(kind=lit(kind), rest="text") for kind in (_EQUAL, whole))),
        transform(deletions, lambda variant, i: named_struct(kind=i + 1, rest=variant)),
        transform(
            array_distinct(deletions),
            lambda variant: named_struct(kind=lit(shortened), rest=variant),
        ),
    )
