"""Detect license texts and notices by aligning documents to templates with patience diff."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from areal.llm.license_templates import TEMPLATES, LicenseTemplate
from areal.llm.stages import broadcast_model
from areal.llm.texts import ALPHANUMERIC, Words, iter_chunks, select_id_and_text
from areal.sources.tables import spread

PositionPairs = list[tuple[int, int]]

_MATCH_FIELDS = {
    "license": pa.string(),
    "coverage": pa.float64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "matches": pa.list_(pa.struct(_MATCH_FIELDS))}
)
# A match may span this multiple of its template's word count, plus _SLACK_WORDS on either side.
_MAX_SPAN_RATIO = 1.5
_SLACK_WORDS = 3


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id` and `matches` (`license`, `coverage`, `start`, `end`).

    Coverage is the fraction of a template's words found in order in the text, ignoring ASCII case,
    punctuation and line breaks. Among overlapping matches, the one with the highest score (aligned
    words minus missing and inserted words) is kept; ties go to the earlier template. Matches are
    sorted by `start`, and offsets are in code points. Null and empty texts have no matches. Each
    row is scanned in full and independently, even if rows share an ID.
    """
    matcher_broadcast = broadcast_model(
        docs.sparkSession, LicenseMatcher(templates, min_coverage)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                [chunk["doc_id"], matcher_broadcast.value.scan(chunk["text"])],
                _RESULT_SCHEMA,
            )

    return spread(select_id_and_text(docs)).mapInArrow(
        scan_partition, from_arrow_schema(_RESULT_SCHEMA)
    )


def align(text: Sequence, template: Sequence) -> PositionPairs:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence
    is kept. The process repeats in each gap between anchors, where other words may now be unique.
    """
    aligned = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_low, template_low), (text_high, template_high) = gap = gaps.pop()
        anchors = _find_anchors(
            text[text_low + 1 : text_high], template[template_low + 1 : template_high]
        )
        if anchors := [(text_low + 1 + i, template_low + 1 + j) for i, j in anchors]:
            aligned += anchors
            candidate_gaps = pairwise([gap[0], *anchors, gap[1]])
            gaps += [
                (a, b) for a, b in candidate_gaps if min(b[0] - a[0], b[1] - a[1]) > 1
            ]
    return sorted(aligned)


def _find_anchors(text: Sequence, template: Sequence) -> PositionPairs:
    """Find alignment anchors among the words that occur exactly once in each sequence.

    If there are none, fall back to a matching first or last word, then to the rarest shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    shared_words = [word for word in text_counts if word in template_counts]
    if not shared_words:
        return []
    text_index, template_index = (
        {word: i for i, word in enumerate(words)} for words in (text, template)
    )
    if unique_words := [
        word for word in shared_words if text_counts[word] == template_counts[word] == 1
    ]:
        return _longest_increasing_subsequence(
            [(text_index[word], template_index[word]) for word in unique_words]
        )
    if text[0] == template[0]:
        return [(0, 0)]
    if text[-1] == template[-1]:
        return [(len(text) - 1, len(template) - 1)]
    rarest = min(
        shared_words, key=lambda word: text_counts[word] * template_counts[word]
    )
    return [(text.index(rarest), template.index(rarest))]


def _longest_increasing_subsequence(pairs: PositionPairs) -> PositionPairs:
    """Find the longest subsequence with increasing template positions, using patience sorting."""
    tails, chains = [], [None]
    for pair in pairs:
        i = bisect_left(tails, pair[1])
        tails[i : i + 1], chains[i + 1 : i + 2] = [pair[1]], [(pair, chains[i])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _seeds(
    template: list[int],
    keywords: list[int],
    word_lengths: list[int],
    min_coverage: float,
) -> list[int]:
    """Select seed positions in a template such that every match aligns at least one.

    The positions of one required keyword are sufficient. Without keywords, select one more position
    than a match may miss, preferring long, non-repeated words because they are likely the rarest.
    """
    if keywords:
        return [i for i, word in enumerate(template) if word == keywords[0]]
    num_words = len(template)
    word_counts = Counter(template)
    max_missing = sum(
        num_aligned / num_words >= min_coverage for num_aligned in range(num_words)
    )
    return sorted(
        range(num_words), key=lambda i: (word_counts[template[i]], -word_lengths[i])
    )[: max_missing + 1]


@dataclass(frozen=True, order=True)
class _Match:
    """A match spanning word positions `first` to `last`, inclusive. A lower `penalty` is better."""

    penalty: int
    template: int
    first: int
    last: int
    coverage: float


class LicenseMatcher:
    """Match texts against templates encoded as word IDs, aligning only candidate regions."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        template_words, template_keywords = (
            Words.of(
                pa.array([getattr(t, field) for t in templates], pa.string()),
                ALPHANUMERIC,
            )
            for field in ("text", "marks")
        )
        self._names = [t.license for t in templates]
        self._min_coverage = min_coverage
        self._vocabulary = pd.Index(np.unique(template_words.hashes()))
        self._texts, self._marks = (
            [word_ids[start:end] for start, end in pairwise(words.bounds)]
            for words in (template_words, template_keywords)
            for word_ids in [self._vocabulary.get_indexer(words.hashes()).tolist()]
        )
        if not all(
            text and set(keywords) <= set(text)
            for keywords, text in zip(self._marks, self._texts)
        ):
            raise ValueError("a template needs words, and its marks must be among them")
        word_lengths = (template_words.ends - template_words.starts).tolist()
        self._seeds = [
            _seeds(text, keywords, word_lengths[start:end], min_coverage)
            for text, keywords, (start, end) in zip(
                self._texts, self._marks, pairwise(template_words.bounds)
            )
        ]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the non-overlapping license matches in each text, sorted by start offset."""
        words = Words.of(texts, ALPHANUMERIC)
        word_ids = self._vocabulary.get_indexer(words.hashes())
        known_positions = np.flatnonzero(word_ids >= 0)
        is_present = (
            np.bincount(word_ids[known_positions], minlength=len(self._vocabulary)) > 0
        )
        matches = {
            match
            for template_id, keywords in enumerate(self._marks)
            if is_present[keywords].all()
            for start, end in self._regions(
                template_id, known_positions, word_ids[known_positions], words.bounds
            )
            if (match := self._match(template_id, word_ids[start:end].tolist(), start))
        }

        is_matched = np.zeros(len(word_ids), bool)
        matches_by_row = defaultdict(list)
        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        for match in sorted(matches):
            if not is_matched[match.first : match.last + 1].any():
                is_matched[match.first : match.last + 1] = True
                row = int(np.searchsorted(words.bounds, match.first, "right")) - 1
                byte_offsets = [
                    words.text_starts[row],
                    words.starts[match.first],
                    words.ends[match.last],
                ]
                text_start, start, end = (
                    byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
                ).tolist()
                values = (
                    self._names[match.template],
                    match.coverage,
                    start - text_start,
                    end - text_start,
                )
                matches_by_row[row].append(
                    dict(zip(_MATCH_FIELDS, values, strict=True))
                )
        return [
            sorted(matches_by_row[row], key=lambda match: match["start"])
            for row in range(len(texts))
        ]

    def _regions(
        self,
        template_id: int,
        positions: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ):
        """Return the spans around seed hits that have enough template words to be candidates."""
        template = self._texts[template_id]
        seeds = self._seeds[template_id]
        seed_hits = [positions[word_ids == template[seed]] for seed in seeds]
        hit_positions = np.concatenate(seed_hits)
        seed_positions = np.repeat(seeds, [len(hits) for hits in seed_hits])
        lookbehind, lookahead = (
            (_MAX_SPAN_RATIO * n).astype(int)
            for n in (seed_positions, len(template) - seed_positions)
        )
        rows = np.searchsorted(offsets, hit_positions, "right")
        starts = np.maximum(
            hit_positions - lookbehind - _SLACK_WORDS, offsets[rows - 1]
        )
        ends = np.minimum(hit_positions + lookahead + _SLACK_WORDS, offsets[rows])
        shared_positions = positions[
            np.bincount(template, minlength=len(self._vocabulary)).astype(bool)[
                word_ids
            ]
        ]
        max_aligned = np.searchsorted(shared_positions, ends) - np.searchsorted(
            shared_positions, starts
        )
        is_candidate = max_aligned / len(template) >= self._min_coverage
        return set(
            zip(starts[is_candidate].tolist(), ends[is_candidate].tolist(), strict=True)
        )

    def _match(self, template_id: int, region: list[int], start: int) -> _Match | None:
        template = self._texts[template_id]
        keywords = set(self._marks[template_id])
        pairs = align(region, template) if keywords.issubset(region) else []
        coverage = len(pairs) / len(template)
        if coverage < self._min_coverage or not keywords <= {
            template[j] for _, j in pairs
        }:
            return None
        first, last = pairs[0][0], pairs[-1][0]
        num_missing = len(template) - len(pairs)
        num_inserted = last - first + 1 - len(pairs)
        penalty = num_missing + num_inserted - len(pairs)
        return _Match(penalty, template_id, start + first, start + last, coverage)
