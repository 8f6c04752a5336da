"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Count every shingle across the corpus, and prune texts with too many unique shingles to meet the
   similarity threshold.
2. Generate token-combination signatures (see `prefixes`) once per remaining distinct word sequence.
3. Treat texts that share a signature as candidate pairs, and verify them on their actual words.

Grouping only needs connectivity, so pairs within a known component are skipped. Texts that share a
signature are first compared with a pivot, the most typical of them, which connects a group of any
size in linear work. Only texts left outside the signature's largest component are then paired with
the rest. Use `find_similar_pairs` to list the matching pairs instead.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    pmod,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from areal.llm.arrays import lengths_to_offsets, lists, ranges, row_sums
from areal.llm.components import find_connected_components
from areal.llm.prefixes import PrefixScheme
from areal.llm.stages import stored
from areal.llm.tally import SHARD_BYTES, ShardedCounter, shard_count
from areal.llm.texts import (
    NON_SPACE,
    Words,
    iter_chunks,
    hash_ngrams,
    select_id_and_text,
)
from areal.operators.lookup import join_lookup

FREQUENCY_CLASS_LIMITS = (32, 4096)

_HOT_SIGNATURE_THRESHOLD = 256
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "words": pa.binary(),
        "rarity": pa.float32(),
        "signature": pa.list_(pa.int64()),
        "reach": pa.list_(pa.int64()),
    }
)


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold_percent: int = 75,
    shingle_size: int = 5,
    class_limits: tuple[int, ...] = FREQUENCY_CLASS_LIMITS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum connected id) for each row.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingles are its distinct
    n-grams of `shingle_size` words; a shorter text forms a single shingle. Two texts match if their
    Jaccard similarity is at least `threshold_percent`. Null and blank texts have no shingles and
    never match. Rows with the same id are one document, connected through any of their texts. A row
    with a null id never matches and has a null component. `class_limits` and `shard_bytes` only
    affect performance.
    """
    scheme = PrefixScheme(threshold_percent, class_limits)
    profiles, representative_map, unique_profiles = _deduplicate_texts(
        docs, scheme, shingle_size, shard_bytes
    )
    exact_edges = (
        representative_map.where("first != doc_id")
        .select("first", "doc_id")
        .toDF("a", "b")
    )
    similar_edges, num_edges = _find_connecting_edges(
        unique_profiles, threshold_percent, shingle_size
    )
    num_candidates = profiles.where(isnotnull("digest")).count()
    components = find_connected_components(
        exact_edges.unionByName(similar_edges), num_edges + num_candidates
    )
    return profiles.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("component_id", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold_percent: int = 75,
    shingle_size: int = 5,
    class_limits: tuple[int, ...] = FREQUENCY_CLASS_LIMITS,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts and a mapping of duplicates to representatives.

    Matching follows `find_near_duplicate_groups`. Each word sequence is represented by its smallest
    id. The first DataFrame holds pairs of representatives, `a` < `b`, with their `similarity`. The
    second maps every other `doc_id` to its `representative`. An id with several texts is scored by
    its most similar one. Repeated rows count once; null ids and texts without words are excluded
    from both DataFrames.

    The number of pairs is quadratic in the number of mutually similar texts. If only the groups
    are needed, `find_near_duplicate_groups` finds them in linear work.
    """
    scheme = PrefixScheme(threshold_percent, class_limits)
    _, representative_map, unique_profiles = _deduplicate_texts(
        docs, scheme, shingle_size, shard_bytes
    )
    candidates = _find_salted_pairs(
        _build_postings(unique_profiles, threshold_percent), threshold_percent
    )
    edges = _score_and_filter_pairs(
        candidates, unique_profiles, threshold_percent, shingle_size
    )
    duplicates = representative_map.where("first != doc_id").selectExpr(
        "doc_id", "first AS representative"
    )
    return (
        edges.groupBy("a", "b").agg(F.max("similarity").alias("similarity")),
        duplicates.distinct(),
    )


def _deduplicate_texts(
    docs: DataFrame, scheme: PrefixScheme, shingle_size: int, shard_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all profiles, each candidate's representative id (`first`), and those ids' profiles."""
    profiles, _ = stored(
        _build_profiles(select_id_and_text(docs), scheme, shingle_size, shard_bytes)
    )
    candidates = profiles.where(isnotnull("digest"))
    representatives = candidates.groupBy("digest").agg(F.min("doc_id").alias("first"))
    unique_profiles, _ = stored(
        candidates.where(isnotnull("words"))
        .join(representatives.toDF("digest", "doc_id"), ["digest", "doc_id"], "semi")
        .drop("digest")
    )
    return (
        profiles,
        join_lookup(candidates.select("digest", "doc_id"), representatives, "digest"),
        unique_profiles,
    )


def _find_connecting_edges(
    profiles: DataFrame, threshold_percent: int, shingle_size: int
) -> tuple[DataFrame, int]:
    """Return a subset of the edges (`a`, `b`) that preserves connectivity, and its row count."""
    postings = unmerged_postings = _build_postings(
        profiles.withColumn("component_id", col("doc_id")), threshold_percent
    )
    edge_dfs, num_edges = [], 0
    while True:
        pairs = _find_pivot_pairs(unmerged_postings, postings, threshold_percent)
        edges, num_added = stored(
            _verify_pairs(pairs, profiles, threshold_percent, shingle_size)
        )
        edge_dfs = [*edge_dfs, edges]
        num_edges = num_edges + num_added
        components = find_connected_components(
            reduce(DataFrame.union, edge_dfs), num_edges
        )
        postings, _ = stored(
            _filter_cross_component_postings(
                _build_postings(
                    _with_component(profiles, components), threshold_percent
                )
            )
        )
        unmerged_postings = postings.where("component_id != main")
        if num_added < _HOT_SIGNATURE_THRESHOLD or not _has_hot_signature(
            unmerged_postings
        ):
            break
    pairs = _find_remaining_pairs(unmerged_postings, postings, threshold_percent)
    edges, num_added = stored(
        _verify_pairs(pairs, profiles, threshold_percent, shingle_size)
    )
    return reduce(DataFrame.union, edge_dfs, edges), num_edges + num_added


def _build_shingle_sets(
    rows: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array, with per-text offsets."""
    hashes, sizes = [], []
    for chunk in iter_chunks(rows.to_batches()):
        words = Words.of(chunk["text"], NON_SPACE)
        # Zero-pad each text so that one shorter than the shingle size still yields one shingle.
        starts = lengths_to_offsets(words.counts + shingle_size - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
        shingles = hash_ngrams(padded, shingle_size)[ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        hashes.append(shingles[is_first_occurrence[:-1]])
        sizes.append(row_sums(is_first_occurrence[:-1], offsets))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes))


def _build_profiles(
    texts: DataFrame, scheme: PrefixScheme, shingle_size: int, shard_bytes: int
) -> DataFrame:
    """Compute `n_shingles` for every row and a `digest` of the words for each candidate text.

    The first row per digest in each shard also holds the `words`, the signatures with their overlap
    upper bounds (`reach`), and `rarity`, which is lowest for the most typical text of a group.
    """
    counter = ShardedCounter(shard_count(texts, shard_bytes), coarse=True)

    def count_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            counter.keys(_build_shingle_sets(rows, shingle_size)[0]), return_counts=True
        )

    def build_shard_profiles(rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        hashes, offsets = _build_shingle_sets(rows, shingle_size)
        keys = counter.keys(hashes)
        sizes = np.diff(offsets)
        counts = counter.totals(global_counts, keys)
        has_min_overlap = row_sums(counts > 0, offsets) >= np.maximum(
            scheme.least_overlap(sizes), 1
        )
        candidate_rows = np.flatnonzero(
            has_min_overlap & rows["doc_id"].is_valid().to_numpy()
        )
        words = Words.of(rows["text"].take(candidate_rows), NON_SPACE)
        sequences = pc.binary_join(
            lists(words.spelled(), words.bounds), b" "
        ).to_pylist()

        columns = {name: [None] * len(rows) for name in _PROFILE_SCHEMA.names}
        seen_sequences = set()
        for row, sequence in zip(candidate_rows, sequences, strict=True):
            columns["digest"][row] = hashlib.sha256(sequence).digest()
            if sequence not in seen_sequences:
                seen_sequences.add(sequence)
                shared_indices = offsets[row] + np.flatnonzero(
                    counts[offsets[row] : offsets[row + 1]]
                )
                signatures_and_bounds = scheme.signatures(
                    keys[shared_indices], counts[shared_indices], int(sizes[row])
                )
                columns["signature"][row], columns["reach"][row] = signatures_and_bounds
                columns["rarity"][row] = (
                    -np.log(counts[shared_indices]).sum() / sizes[row]
                )
                columns["words"][row] = sequence
        return pa.table(
            columns | {"doc_id": rows["doc_id"], "n_shingles": sizes}, _PROFILE_SCHEMA
        )

    return counter.exchange(
        texts,
        count_shingles,
        build_shard_profiles,
        from_arrow_schema(_PROFILE_SCHEMA),
        least=2,
    )


def _build_postings(profiles: DataFrame, threshold_percent: int) -> DataFrame:
    """Build an inverted index with one posting per text and signature.

    A posting is `strong` if its overlap bound (`reach`) meets the threshold for a set of equal size.
    The smaller set of a matching pair is always strong at the first signature the two share.
    """
    metadata_columns = profiles.drop("words", "signature", "reach").columns
    postings = profiles.select(
        *metadata_columns, inline(arrays_zip("signature", "reach"))
    )
    is_strong = _meets_jaccard_threshold(
        col("reach"), 2 * col("n_shingles"), threshold_percent
    )
    return postings.withColumn("strong", is_strong)


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold_percent: int
) -> Column:
    return (100 + threshold_percent) * overlap >= threshold_percent * total_size


def _with_component(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Add the current `component_id` and the component size (`members`, null for singletons)."""
    sizes = components.groupBy("component_id").agg(count("*").alias("members"))
    joined = profiles.join(
        join_lookup(components, sizes, "component_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_candidate_pairs(
    probes: DataFrame,
    postings: DataFrame,
    join_keys: list[str],
    condition: str,
    threshold_percent: int,
) -> DataFrame:
    """Return distinct pairs (`a`, `b`) sharing a signature whose overlap bound meets the threshold."""
    max_overlap = least("a.reach", "b.reach")
    total_size = col("a.n_shingles") + col("b.n_shingles")
    return (
        probes.alias("a")
        .join(postings.hint("merge").alias("b"), join_keys)
        .where(
            expr(condition)
            & _meets_jaccard_threshold(max_overlap, total_size, threshold_percent)
        )
        .select(col("a.doc_id").alias("a"), col("b.doc_id").alias("b"))
        .distinct()
    )


def _find_pivot_pairs(
    unmerged_postings: DataFrame, postings: DataFrame, threshold_percent: int
) -> DataFrame:
    """Pair each signature's pivot with that signature's postings in other components.

    The pivot is the strong unmerged posting with the lowest `rarity`.
    """
    pivot_fields = struct("rarity", "doc_id", "component_id", "n_shingles", "reach")
    pivot = F.min(when(col("strong"), pivot_fields)).alias("pivot")
    pivots = unmerged_postings.groupBy("signature").agg(
        pivot, count("*").alias("texts")
    )
    pivots = pivots.where("texts > 1").select("signature", "pivot.*").hint("rebalance")
    return _find_candidate_pairs(
        pivots,
        postings,
        ["signature"],
        "a.component_id != b.component_id",
        threshold_percent,
    )


def _find_remaining_pairs(
    unmerged_postings: DataFrame, postings: DataFrame, threshold_percent: int
) -> DataFrame:
    """Return all candidate pairs that could still merge two components.

    At least one posting must be strong, which avoids pairing texts that only share a passage.
    """
    probes = unmerged_postings.withColumnRenamed("strong", "probe_is_strong")
    allowed_probe_flags = explode(expr("IF(strong, array(true, false), array(true))"))
    replicated_postings = postings.withColumn("probe_is_strong", allowed_probe_flags)
    condition = "b.component_id = b.main OR b.component_id > a.component_id"
    return _find_candidate_pairs(
        probes,
        replicated_postings,
        ["signature", "probe_is_strong"],
        condition,
        threshold_percent,
    )


def _find_salted_pairs(postings: DataFrame, threshold_percent: int) -> DataFrame:
    """Return all candidate pairs with `a` < `b`, salting hot signatures to limit join skew."""
    num_salts = (
        ceil(count_if("strong") / _HOT_SIGNATURE_THRESHOLD).cast("int").alias("blocks")
    )
    signature_stats = postings.groupBy("signature").agg(
        num_salts, count("*").alias("texts")
    )
    signature_stats = signature_stats.where("texts > 1 AND blocks > 0").hint(
        "rebalance"
    )
    shared_postings, _ = stored(
        postings.hint("merge").join(signature_stats, "signature")
    )
    probes = shared_postings.where("strong").withColumn(
        "block", pmod(F.hash("doc_id"), "blocks")
    )
    replicated_postings = shared_postings.withColumn(
        "block", expr("explode(sequence(0, blocks - 1))")
    )
    condition = (
        "a.doc_id != b.doc_id AND (a.n_shingles, a.doc_id) < (b.n_shingles, b.doc_id)"
    )
    pairs = _find_candidate_pairs(
        probes,
        replicated_postings,
        ["signature", "block"],
        condition,
        threshold_percent,
    )
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _filter_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Keep postings whose signature spans multiple components, adding the largest as `main`."""
    signature_stats = postings.groupBy("signature").agg(
        F.max(struct("members", "component_id"))["component_id"].alias("main"),
        (F.min("component_id") < F.max("component_id")).alias("mixed"),
    )
    cross_component_signatures = (
        signature_stats.where("mixed").drop("mixed").hint("rebalance")
    )
    return postings.hint("merge").join(cross_component_signatures, "signature")


def _has_hot_signature(unmerged_postings: DataFrame) -> bool:
    """Check whether any signature has enough strong unmerged postings for another pivot pass."""
    signature_counts = unmerged_postings.where("strong").groupBy("signature").count()
    return not signature_counts.where(col("count") > _HOT_SIGNATURE_THRESHOLD).isEmpty()


def _verify_pairs(
    pairs: DataFrame, profiles: DataFrame, threshold_percent: int, shingle_size: int
) -> DataFrame:
    return _score_and_filter_pairs(
        pairs, profiles, threshold_percent, shingle_size
    ).select("a", "b")


def _score_and_filter_pairs(
    pairs: DataFrame, profiles: DataFrame, threshold_percent: int, shingle_size: int
) -> DataFrame:
    """Return matching pairs with their exact Jaccard `similarity`, computed on words, not hashes."""

    def to_shingles(sequence: bytes) -> set[tuple[bytes, ...]]:
        words = sequence.split(b" ")
        return set(zip(*(words[offset:] for offset in range(shingle_size)))) or {
            tuple(words)
        }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_words = None
        for batch in batches:
            sizes = []
            for a_words, b_words in zip(
                batch["a_words"], batch["b_words"], strict=True
            ):
                if a_words != cached_words:
                    cached_words = a_words
                    a_shingles = to_shingles(a_words.as_py())
                b_shingles = to_shingles(b_words.as_py())
                sizes.append(
                    (len(a_shingles & b_shingles), len(a_shingles) + len(b_shingles))
                )
            overlap, total_size = np.array(sizes, np.int64).reshape(-1, 2).T
            scored_pairs = {
                "a": batch["a"],
                "b": batch["b"],
                "similarity": overlap / (total_size - overlap),
            }
            yield pa.record_batch(scored_pairs).filter(
                100 * overlap >= threshold_percent * (total_size - overlap)
            )

    for side in "ba":
        words = profiles.select("doc_id", "words").toDF(side, f"{side}_words")
        pairs = pairs.join(words.hint("merge"), side)
    return pairs.mapInArrow(score_batches, "a long, b long, similarity double")
