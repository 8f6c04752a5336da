"""Sample SentencePiece segmentations of each text without replacement.

Uses the Gumbel-top-k trick: after adding Gumbel noise to the log probability of every segmentation,
the top k form a sample without replacement. An A* search finds them without enumerating the rest
(Maddison, Tarlow and Minka, 2014; Kool, van Hoof and Welling, 2019). The priority of a set of
segmentations is its maximum perturbed score, which can be drawn from its total probability alone.
"""

import heapq
import math
import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, when, xxhash64

from areal.functions.columns import ColumnOrName, as_column
from areal.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lists,
    mix64,
    owners,
    pack,
    ranges,
)
from areal.llm.pieces import SPACE, Lattice, Vocabulary, load_vocabulary
from areal.llm.stages import configure_arrow_batch_size, broadcast_model
from areal.llm.texts import iter_chunks, select_id_and_text, concat_texts
from areal.sources.tables import spread

_SAMPLE_SCHEMA = """doc_id long, sample int, ids array<int>, log_probability double,
    log_inclusion double, round_trip boolean"""
# The lattice and random walks use about 100 bytes of memory per byte of text.
_LATTICE_TEXT_BYTES = 256 << 10
_NO_EDGES = np.empty(0, np.int64)


def sample_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `samples` distinct segmentations of each row's full text, one per output row.

    Returns `doc_id`, the zero-based `sample` index, the token `ids`, the natural logs of the
    segmentation's probability and inclusion probability (weight a sample by the ratio of these
    probabilities for an unbiased estimate), and `round_trip`, which is true if the ids decode to
    the exact input text. A higher `alpha` favours the most probable segmentations.

    A text with fewer than `samples` segmentations yields all of them; a null or empty text yields
    one row with empty `ids`. The random draws depend only on `seed` and `doc_id` (even if null), so
    samples are deterministic across duplicate rows, task retries and repartitioning.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = broadcast_model(
        docs.sparkSession, load_vocabulary(model_file, alpha)
    )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _LATTICE_TEXT_BYTES):
            yield sample_batch(chunk, broadcast_vocab.value, samples)

    seeded_df = spread(select_id_and_text(docs)).withColumn(
        "seed", xxhash64(lit(seed), "doc_id")
    )
    return seeded_df.mapInArrow(sample_partition, _SAMPLE_SCHEMA)


def decode_ids(
    spark: SparkSession, model_file: str, ids: ColumnOrName = "ids"
) -> Column:
    """Decode token `ids` to text, returning null for a null array.

    Control ids decode to an empty string, null and out-of-range ids to the model's unknown token,
    and invalid UTF-8 bytes to U+FFFD.
    """
    broadcast_vocab = broadcast_model(spark, load_vocabulary(model_file))

    def decode(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().fill_null(0)
        is_valid = (flat_ids >= 0) & (flat_ids < len(broadcast_vocab.value.surfaces))
        flat_ids = np.where(is_valid, flat_ids, broadcast_vocab.value.unknown_id)
        return broadcast_vocab.value.decode(
            flat_ids, lengths_to_offsets(lengths.to_numpy())
        )

    decoded = arrow_udf(decode, "binary")(ids).cast("string")
    return when(as_column(ids).isNotNull(), make_valid_utf8(decoded))


def sample_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, samples: int
) -> pa.RecordBatch:
    """Sample segmentations for a batch with `doc_id`, `text` and `seed` columns."""
    data, text_offsets = concat_texts(batch["text"], before=b" ")
    is_word_start = np.append(data == SPACE, True)
    is_word_start[1:-1] &= data[:-1] != SPACE
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pack(data, word_offsets).dictionary_encode()
    lattice = Lattice(words.dictionary, vocabulary)
    word_to_text = owners(np.diff(np.searchsorted(word_offsets, text_offsets)))

    seeds = batch["seed"].to_numpy().view(np.uint64)
    searches = [_SegmentationSearch(lattice, seed) for seed in seeds.tolist()]
    # Skip the leading space for empty texts.
    text_starts = text_offsets[:-1] + (np.diff(text_offsets) == 1)
    for _ in range(samples):
        # In a subtree with no previous sample, an ordinary random walk yields the best leaf.
        prefixes, seeds = [search.next_prefix() for search in searches], mix64(
            seeds + GOLDEN_GAMMA
        )
        consumed_bytes = [
            len(data) if edges is None else lattice.size[edges].sum()
            for edges in prefixes
        ]
        walk_starts = np.maximum(
            word_offsets[:-1], (text_starts + consumed_bytes)[word_to_text]
        )
        salts = (seeds - text_starts.view(np.uint64) * GOLDEN_GAMMA)[word_to_text]
        sampled_edges = np.full(len(data), -1)
        for position, edge in lattice.walk(
            words.indices.to_numpy(), walk_starts, word_offsets[1:], salts
        ):
            sampled_edges[position] = edge
        positions = np.flatnonzero(sampled_edges >= 0)
        walks = np.split(
            sampled_edges[positions], np.searchsorted(positions, text_offsets[1:-1])
        )
        for search, prefix, walk in zip(searches, prefixes, walks, strict=True):
            if prefix is not None:
                search.emit(prefix, walk)

    sample_counts = np.array([len(search.paths) for search in searches])
    rows = batch.take(owners(sample_counts))
    paths = [path for search in searches for path in search.paths]
    ids = lattice.piece[np.concatenate([path.edges for path in paths])]
    id_offsets = lengths_to_offsets([len(path.edges) for path in paths])
    decoded = vocabulary.decode(ids, id_offsets)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "sample": ranges(0, sample_counts).astype(np.int32),
            "ids": lists(ids, id_offsets),
            "log_probability": [path.log_probability for path in paths],
            "log_inclusion": [
                log_prob for search in searches for log_prob in search.log_inclusions()
            ],
            "round_trip": pc.equal(decoded, rows["text"].cast(pa.binary())),
        }
    )


@dataclass(frozen=True)
class _SampledPath:
    """A sampled lattice path. `forks` are the steps that have an unexplored alternative edge, and
    `rest[n]` is the log probability of following the path from fork n to the end."""

    edges: np.ndarray
    log_probability: float
    forks: np.ndarray
    rest: np.ndarray


class _SegmentationSearch:
    """A* search for one text, with a priority queue of disjoint sets covering all unsampled paths.

    Each set shares a prefix with one of the sampled `paths` up to a fork. It then takes a given
    alternative edge or, if none is given, deviates from the path at this or any later fork.
    """

    def __init__(self, lattice: Lattice, seed: int):
        self.paths: list[_SampledPath] = []
        self._lattice = lattice
        self._random = random.Random(seed)
        self._agenda = []
        self._arrivals = count()
        self._priority = self._gumbel(0.0)

    def next_prefix(self) -> np.ndarray | None:
        """Return the next-best path's edges up to where it deviates from all samples, or None."""
        if not self.paths:
            return _NO_EDGES
        while self._agenda:
            cost, _, path, fork, edge = heapq.heappop(self._agenda)
            self._priority = -cost
            if edge is not None:
                return np.append(path.edges[: path.forks[fork]], edge)
            self._split(path, fork)
        return None

    def emit(self, prefix: np.ndarray, walk: np.ndarray) -> None:
        """Record the best path in the set chosen by `next_prefix` and requeue the remainder."""
        log_probs = self._lattice.log_chance[walk]
        forks = np.flatnonzero(log_probs)
        suffix_log_probs = np.cumsum(log_probs[forks[::-1]])[::-1]
        path_log_prob = float(
            self._lattice.log_chance[prefix].sum() + suffix_log_probs[:1].sum()
        )
        path = _SampledPath(
            np.concatenate([prefix, walk]),
            path_log_prob,
            forks + len(prefix),
            suffix_log_probs,
        )
        self.paths.append(path)
        if len(forks):
            self._push(self._below(_log_deviation_probability(path, 0)), path, 0, None)

    def log_inclusions(self) -> list[float]:
        """Return each path's log probability of exceeding the best unsampled perturbed score."""
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        margins = (min(path.log_probability - threshold, 10) for path in self.paths)
        return [m if m < -40 else math.log(-math.expm1(-math.exp(m))) for m in margins]

    def _split(self, path: _SampledPath, fork: int) -> None:
        """Split a set by the edge at its fork. One subset, drawn by mass, inherits the priority."""
        lattice = self._lattice
        sampled_edge = path.edges[path.forks[fork]]
        node = lattice.source[sampled_edge]
        prefix_log_prob = path.log_probability - path.rest.item(fork)
        subsets = [
            (prefix_log_prob + lattice.log_chance.item(edge), fork, edge)
            for edge in range(lattice.first[node], lattice.first[node + 1])
            if edge != sampled_edge
        ]
        if fork + 1 < len(path.forks):
            subsets.append((_log_deviation_probability(path, fork + 1), fork + 1, None))
        best_subset = max(subsets, key=lambda subset: self._gumbel(subset[0]))
        for subset in subsets:
            self._push(
                self._priority if subset is best_subset else self._below(subset[0]),
                path,
                *subset[1:]
            )

    def _push(
        self, priority: float, path: _SampledPath, fork: int, edge: int | None
    ) -> None:
        heapq.heappush(
            self._agenda, (-priority, next(self._arrivals), path, fork, edge)
        )

    def _gumbel(self, log_mass: float) -> float:
        return log_mass - math.log(self._random.expovariate() or math.ulp(0))

    def _below(self, log_mass: float) -> float:
        """Sample from a Gumbel distribution truncated above at the current priority."""
        untruncated = self._gumbel(log_mass)
        return min(untruncated, self._priority) - math.log1p(
            math.exp(-abs(untruncated - self._priority))
        )


def _log_deviation_probability(path: _SampledPath, fork: int) -> float:
    """Return the log probability of following `path` to `fork` and deviating there or later."""
    suffix_log_prob = path.rest.item(fork)
    return (
        path.log_probability - suffix_log_prob + math.log(-math.expm1(suffix_log_prob))
    )
