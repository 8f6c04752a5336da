"""Detect benchmark contamination using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each sliding window
of words, so a shared window has the same fingerprint at the same offset on both sides. After a join
on fingerprints, each match is extended by comparing the surrounding words. No match is missed, and
hash collisions cannot cause false positives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from areal.functions.columns import evaluate_once, named_struct, coalesce_zero
from areal.llm.arrays import lengths_to_offsets, lists, owners, ranges
from areal.llm.stages import tree_reduce_arrays, stored
from areal.llm.texts import (
    ALPHANUMERIC,
    Words,
    iter_chunks,
    hash_ngrams,
    select_id_and_text,
    row_key,
    sanitize_text,
)
from areal.sources.tables import spread

WINDOW_WORDS = 13

# A seed is a fingerprint plus context words: `behind` precedes its k-gram and `ahead` starts at it.
_SEEDS_TYPE = """array<struct<
    fingerprint: long, tier: int, position: long, behind: array<binary>, ahead: array<binary>>>"""
_BLOOM_BITS_PER_SEED = 4096
_MAX_BLOOM_BITS = 1 << 27


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    threshold_percent: int = 5,
) -> DataFrame:
    """Report the overlap of each row in `docs` with the benchmark `items` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and characters of any other script, with A-Z lowercased.
    A word matches if it is part of `window` consecutive words shared with an item, or of a shorter
    item that appears in full. Returns `doc_id`, `n_words`, `n_hit`, the sorted `item_ids`, the
    matched `spans` (word positions, end exclusive) and `contaminated`, which is true if there is a
    match and at least `threshold_percent` of the words are matched.

    Texts without words never match. An item with a null id can match but is omitted from
    `item_ids`. Duplicate items count once. Duplicate documents and documents with null ids each
    get their own output row.
    """
    item_seeds, num_seeds = stored(_extract_item_seeds(items, window))
    tiers = sorted(row.tier for row in item_seeds.select("tier").distinct().collect())
    docs_with_seeds, _ = stored(
        _extract_document_seeds(
            docs, window, tiers or [window], _build_bloom_filter(item_seeds, num_seeds)
        )
    )

    matches = _extend_seed_matches(
        docs_with_seeds.select("row", inline("seeds")), item_seeds
    )
    match_spans = collect_set(struct("first", "last"))
    matched_positions = flatten(
        transform(match_spans, lambda span: sequence(span["first"], span["last"]))
    )
    matches_by_doc = matches.groupBy("row").agg(
        sort_array(array_distinct(matched_positions)).alias("words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    matches_by_doc = matches_by_doc.select(
        "row",
        "item_ids",
        size("words").cast("long").alias("n_hit"),
        _positions_to_spans().alias("spans"),
    )
    report = docs_with_seeds.join(matches_by_doc, "row", "left").select(
        "row.doc_id",
        "n_words",
        coalesce_zero("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
    )
    meets_threshold = 100 * col("n_hit") >= threshold_percent * col("n_words")
    return report.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def winnow(
    ngram_hashes: np.ndarray, text_indices: np.ndarray, window: int
) -> np.ndarray:
    """Return the positions of k-grams with the minimum hash in any `window` words of one text."""
    ngrams_per_window = window - _gram_size(window) + 1
    num_windows = len(text_indices) - window + 1
    if num_windows <= 0:
        return np.empty(0, np.int64)
    min_hashes = ngram_hashes[:num_windows].copy()
    for offset in range(1, ngrams_per_window):
        np.minimum(
            min_hashes, ngram_hashes[offset : offset + num_windows], out=min_hashes
        )
    within_text = text_indices[:num_windows] == text_indices[window - 1 :]
    selected = np.zeros(len(ngram_hashes), bool)
    for offset in range(ngrams_per_window):
        selected[offset : offset + num_windows] |= within_text & (
            ngram_hashes[offset : offset + num_windows] == min_hashes
        )
    return np.flatnonzero(selected)


def _gram_size(window: int) -> int:
    return math.ceil(0.6 * window)


def _assign_window_tiers(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return each item's window size. Short items round down to a power of two to limit tiers."""
    return np.where(
        lengths >= window, window, 1 << np.log2(np.maximum(lengths, 1)).astype(int)
    )


def _seeds(words: Words, window: int, tiers: list[int], predicate) -> pa.ListArray:
    """Return each text's seeds that satisfy `predicate(tier, text_indices, fingerprints)`."""
    word_hashes = words.hashes()
    text_indices = owners(words.counts)
    seeds = []
    for tier in tiers:
        ngram_hashes = hash_ngrams(word_hashes, _gram_size(tier))
        starts = winnow(ngram_hashes, text_indices, tier)
        starts = starts[predicate(tier, text_indices[starts], ngram_hashes[starts])]
        seeds.append(
            np.stack(
                [
                    starts,
                    ngram_hashes[starts].view(np.int64),
                    np.full(len(starts), tier),
                ]
            )
        )
    seeds = np.concatenate(seeds, axis=1)
    starts, fingerprints, tier = seeds[:, np.argsort(seeds[0], kind="stable")]
    position = starts - words.bounds[text_indices[starts]]
    remaining = words.bounds[text_indices[starts] + 1] - starts
    num_behind = np.minimum(position, window - 1)
    num_ahead = np.minimum(remaining, window)
    fields = {
        "fingerprint": pa.array(fingerprints),
        "tier": pa.array(tier, pa.int32()),
        "position": pa.array(position),
        "behind": lists(
            words.spelled(-ranges(1 - starts, num_behind)),
            lengths_to_offsets(num_behind),
        ),
        "ahead": lists(
            words.spelled(ranges(starts, num_ahead)), lengths_to_offsets(num_ahead)
        ),
    }
    return lists(
        pa.record_batch(fields).to_struct_array(), np.searchsorted(starts, words.bounds)
    )


def _extract_item_seeds(items: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct seeds and its minimum match length in words (`needs`)."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"], ALPHANUMERIC)
            item_tiers = _assign_window_tiers(words.counts, window)
            tiers = np.unique(item_tiers).tolist()
            seeds = _seeds(
                words,
                window,
                tiers,
                lambda tier, text_indices, _, item_tiers=item_tiers: item_tiers[
                    text_indices
                ]
                == tier,
            )
            min_match_lengths = np.minimum(words.counts, window)
            yield pa.record_batch(
                {
                    "item_id": chunk["item_id"],
                    "needs": min_match_lengths,
                    "seeds": seeds,
                }
            )

    texts = items.select("item_id", sanitize_text().alias("text"))
    schema = f"item_id {texts.dtypes[0][1]}, needs long, seeds {_SEEDS_TYPE}"
    seeds = texts.mapInArrow(extract_seeds, schema).select(
        "item_id", "needs", inline("seeds")
    )
    return seeds.drop("position").distinct()


def _build_bloom_filter(item_seeds: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a single-hash Bloom filter of the item fingerprints, capped at 16 MB."""
    num_bytes = (
        min(_BLOOM_BITS_PER_SEED << num_seeds.bit_length(), _MAX_BLOOM_BITS) // 8
    )

    def build_partition_filter(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bloom_filter = np.zeros(num_bytes, np.uint8)
        for batch in batches:
            np.bitwise_or.at(
                bloom_filter,
                *_bloom_positions(batch["fingerprint"].to_numpy(), num_bytes),
            )
        return bloom_filter

    return tree_reduce_arrays(
        item_seeds.select("fingerprint"), build_partition_filter, np.bitwise_or.reduce
    )


def _bloom_positions(
    fingerprints: np.ndarray, num_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    signed = fingerprints.view(np.int64)
    return (signed >> 3) & (num_bytes - 1), (1 << (signed & 7)).astype(np.uint8)


def _extract_document_seeds(
    docs: DataFrame, window: int, tiers: list[int], bloom_filter: np.ndarray
) -> DataFrame:
    """Return `n_words` and `seeds` per `row`, applying the Bloom filter to reduce shuffle size."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def might_contain(
        _tier: int, _text_indices: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        byte_indices, bit_masks = _bloom_positions(
            fingerprints, len(broadcast_filter.value)
        )
        return broadcast_filter.value[byte_indices] & bit_masks > 0

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words.of(chunk["text"], ALPHANUMERIC)
            seeds = _seeds(words, window, tiers, might_contain)
            yield pa.record_batch(
                {"row": chunk["row"], "n_words": words.counts, "seeds": seeds}
            )

    texts = spread(select_id_and_text(docs)).select(row_key().alias("row"), "text")
    return texts.mapInArrow(
        extract_seeds, f"row {texts.dtypes[0][1]}, n_words long, seeds {_SEEDS_TYPE}"
    )


def _extend_seed_matches(document_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Extend seed matches and return the `first` and `last` position of those long enough."""
    pairs = document_seeds.alias("doc").join(
        item_seeds.alias("item"), ["fingerprint", "tier"]
    )

    def common_prefix_length(column: str) -> Column:
        is_equal = zip_with(
            f"doc.{column}", f"item.{column}", lambda a, b: a.eqNullSafe(b)
        )
        return array_position(array_append(is_equal, False), False) - 1

    match_lengths = evaluate_once(
        back=common_prefix_length("behind"), forth=common_prefix_length("ahead")
    )
    return (
        pairs.select("row", "item_id", "position", "needs", match_lengths)
        .filter("back + forth >= needs")
        .selectExpr(
            "row", "item_id", "position - back AS first", "position + forth - 1 AS last"
        )
    )


def _positions_to_spans() -> Column:
    """Merge consecutive positions in the sorted `words` column into end-exclusive spans."""
    next_positions = transform("words", lambda position: position + 1)
    starts = array_except("words", next_positions)
    ends = array_except(next_positions, "words")
    return zip_with(starts, ends, lambda start, end: named_struct(start=start, end=end))
