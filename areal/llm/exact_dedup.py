"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give each distinct block an integer id
(`name`). Adjacent ids are paired and assigned new ids in the same way until each text has a single
id. Ids come from comparing block contents, so different texts can never collide. All steps are
DataFrame operations.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from areal.functions.columns import named_struct
from areal.llm.stages import stored
from areal.llm.texts import select_id_and_text, row_key, sanitize_text
from areal.operators.lookup import NARROW_ROW_BYTES, join_lookup, with_join_hint

BLOCK_BYTES = 2048

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_NUM_SALTS = 1024


def find_duplicate_groups(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. The canonical row is the one with the most code points, with ties
    broken by smallest id, nulls last. Repeated rows each count toward the group size and get the
    same result. The digest is computed on the text without whitespace. It identifies a group across
    runs and is not used for matching.
    """
    members = _assign_duplicate_groups(
        docs, block_bytes, sha2(_remove_whitespace(), 256).alias("text_sha256")
    )
    is_canonical = col("row.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept")
    keep_id = col("keeper.doc_id").alias("keep_id")
    return members.select(
        "row.doc_id", keep_id, "group_size", is_canonical, "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate `docs`, keeping the canonical rows as defined by `find_duplicate_groups`.

    If several rows have the canonical id and text, an arbitrary one is kept.
    """
    duplicates = _assign_duplicate_groups(docs, block_bytes).filter("group_size > 1")
    key_counts = duplicates.groupBy("row", expr("row = keeper AS stays")).count()
    duplicate_keys, num_keys = stored(
        key_counts.filter("NOT stays OR count > 1").select("row", "stays")
    )
    duplicate_keys = with_join_hint(duplicate_keys, num_keys * NARROW_ROW_BYTES)
    keyed_rows = docs.select(
        struct("*").alias("whole"), row_key(sanitize_text()).alias("row")
    )
    deduplicated = keyed_rows.join(duplicate_keys, "row", "anti")
    if not duplicate_keys.filter("stays").isEmpty():
        repeated_canonical_rows = keyed_rows.join(
            duplicate_keys.filter("stays"), "row", "semi"
        )
        deduplicated = deduplicated.unionByName(
            repeated_canonical_rows.dropDuplicates(["row"])
        )
    return deduplicated.select("whole.*")


def _assign_duplicate_groups(
    docs: DataFrame, block_bytes: int, *extra_columns: Column
) -> DataFrame:
    """Return each `row` with `extra_columns`, its `group_size` and its canonical row (`keeper`)."""
    texts = select_id_and_text(docs)
    keyed_rows = texts.select(
        row_key().alias("row"), length("text").alias("length"), *extra_columns
    )
    with_content_ids, _ = stored(
        keyed_rows.join(assign_content_ids(texts, block_bytes), "row")
    )
    sort_key = named_struct(
        shortness=-col("length"), unnamed=isnull("row.doc_id"), row="row"
    )
    groups = with_content_ids.groupBy("level", "name").agg(
        F.min(sort_key)["row"].alias("keeper"), F.count("*").alias("group_size")
    )
    return join_lookup(with_content_ids, groups, ["level", "name"])


def assign_content_ids(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each distinct `row` a content id (`level`, `name`) shared only with its duplicates.

    A text is finished once it is reduced to a single id, so each level has at most two thirds of
    the rows of the previous one, and a text of n blocks takes log2(n) levels.
    """
    symbols = _split_into_blocks(texts, block_bytes)
    finished = []
    for level in count():
        symbol_ids, _ = stored(_assign_symbol_ids(symbols))
        finished.append(
            symbol_ids.filter("last = 0").select(
                "row", lit(level).alias("level"), "name"
            )
        )
        unfinished = symbol_ids.filter("last > 0")
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, finished).dropDuplicates(["row"])
        symbols = _pair_adjacent_ids(unfinished)


def _remove_whitespace() -> Column:
    """Return `text` as binary without whitespace. Literal replacement is much faster than a regex."""
    text = reduce(lambda acc, char: replace(acc, lit(char)), _WHITE_SPACE, col("text"))
    return text.cast("binary")


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks (`symbol`) at `position` 0 to `last`. An empty text yields one."""
    last_position = greatest(
        expr(f"(length(bytes) - 1) div {block_bytes}"), lit(0)
    ).cast("int")
    positions = texts.select(
        row_key().alias("row"), _remove_whitespace().alias("bytes")
    ).select("*", explode(sequence(lit(0), last_position)).alias("position"))
    block = substring("bytes", col("position") * block_bytes + 1, block_bytes)
    return positions.select(
        "row", "position", last_position.alias("last"), block.alias("symbol")
    )


def _pair_adjacent_ids(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's symbols, padding an unpaired last id with null."""
    parent_positions = (
        shiftright(column, 1).alias(column) for column in ("position", "last")
    )
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    return symbol_ids.groupBy("row", *parent_positions).agg(
        named_struct(left=left, right=right).alias("symbol")
    )


def _assign_symbol_ids(symbols: DataFrame) -> DataFrame:
    """Replace each `symbol` with an id (`name`) built from its hash bucket and its rank within it.

    The hash only selects the bucket in which a symbol is sorted, so ids are independent of the
    partitioning and stable across task retries. To handle skew, each bucket is first sorted in
    salted partitions, and only one row per distinct symbol and salt reaches the final ranking.
    """
    salted_window = Window.partitionBy("bucket", "salt").orderBy("symbol")
    salted = symbols.withColumns(
        {
            "bucket": shiftright(xxhash64("symbol"), 32),
            "salt": F.hash("row", "position").bitwiseAND(_NUM_SALTS - 1),
        }
    )
    # Both sides of the join below must read the same columns, or Spark would run this shuffle twice.
    ranked = salted.withColumns(
        {
            "kind": F.rank().over(salted_window),
            "turn": row_number().over(
                salted_window.orderBy("symbol", "row", "position", "last")
            ),
        }
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("symbol"))
    join_keys = ["bucket", "salt", "kind"]
    symbol_id = shiftleft("bucket", 32) + rank
    symbol_ids = ranked.filter("turn = kind").select(
        *join_keys, symbol_id.alias("name")
    )
    return ranked.join(symbol_ids, join_keys).select("row", "position", "last", "name")
