"""A NumPy maximum-entropy language model with feature hashing and a hierarchical softmax.

The root class is the whole vocabulary. Each class is split into two halves balanced by word count,
until every leaf holds a single word:

    P(word | history) = the product of P(half | class, history) over the classes containing the word

The model is therefore normalized for any vocabulary size, and any two words are separated by a
binary decision that depends on the history. Each decision adds one weight per feature, indexed by a
hash of the feature and class, to the unigram log odds. The untrained model is the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import iadd

import numpy as np
import pyarrow as pa

from areal.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, owners, ranges
from areal.llm.texts import NON_SPACE, Words

# Distances back to each feature's context words: a bigram, a trigram and a skip-bigram.
CONTEXTS = ((1,), (1, 2), (2,))

_WEIGHT_BITS = 22
_TRAIN_BATCH_SIZE = 4096
_SCORE_BATCH_SIZE = 32768
# Above this many tokens per class, splitting empty classes is cheaper than filtering them out.
_DENSE_TOKENS_PER_CLASS = 64


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather in-range indices along the last axis. Wrap mode is cheaper than bounds checking."""
    return values.take(indices, axis=-1, mode="wrap")


def _take_sorted(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather by strictly increasing indices, returning a view if they are contiguous."""
    index_slice = _as_slice(indices)
    return values[..., index_slice] if index_slice else _take(values, indices)


def _as_slice(indices: np.ndarray) -> slice | None:
    """Convert strictly increasing indices to a slice, or return None if they are not contiguous."""
    first, last = int(indices[0]), int(indices[-1])
    return slice(first, last + 1) if last - first < len(indices) else None


def _weight_indices(features: np.ndarray, class_hashes: np.ndarray) -> np.ndarray:
    """Hash each (feature, class) pair to an index into the weight array."""
    indices = features * class_hashes
    indices >>= 64 - _WEIGHT_BITS
    return indices.view(np.int64)


def _packed_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers, packing indices into the low bits for speed when they fit."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    return (
        np.sort(values.astype(np.int64) << index_bits | np.arange(len(values)))
        & (1 << index_bits) - 1
    )


def _may_hold_tokens(num_classes: int, class_ids: np.ndarray) -> np.ndarray | bool:
    return (
        len(class_ids) > _DENSE_TOKENS_PER_CLASS * num_classes
        or np.bincount(class_ids, minlength=num_classes) > 0
    )


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts, each terminated by an end-of-text token.

    Stores token `hashes`, two-byte suffixes (`endings`) and per-text offsets (`bounds`).
    """

    hashes: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts, NON_SPACE)
        suffixes = (
            words.data[words.ends - 2].astype(np.int32) << 8
            | words.data[words.ends - 1]
        )
        return cls(
            np.insert(words.hashes(), words.bounds[1:], 0),
            np.insert(suffixes, words.bounds[1:], 0),
            words.bounds + np.arange(len(words.bounds)),
        )

    @staticmethod
    def hashes_in(texts: pa.Array) -> np.ndarray:
        """Return the word hashes of `texts`, followed by a single end-of-text hash."""
        return np.append(Words.of(texts, NON_SPACE).hashes(), np.uint64(0))


@dataclass(frozen=True)
class Classes:
    """A hierarchy of word classes, each a range of word IDs. Out-of-vocabulary words have ID 0.

    Consecutive words with the same suffix and count are run-length encoded. Only the run `bounds`,
    suffixes (`endings`), `counts` and cumulative smoothed `mass` before each bound are stored.
    """

    bounds: np.ndarray
    endings: np.ndarray
    counts: np.ndarray
    mass: np.ndarray

    @classmethod
    def of(
        cls,
        run_lengths: np.ndarray,
        suffixes: np.ndarray,
        counts: np.ndarray,
        smoothing: float,
    ) -> "Classes":
        """Build the hierarchy from each run's length, suffix and per-word count."""
        run_lengths = np.append(1, run_lengths)
        suffixes = np.insert(suffixes, 0, 0)
        counts = np.append(0, counts)
        mass = lengths_to_offsets(
            run_lengths * counts
        ) + smoothing * lengths_to_offsets(run_lengths)
        return cls(
            lengths_to_offsets(run_lengths).astype(np.float64), suffixes, counts, mass
        )

    def runs(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the run index of each word ID."""
        order = _packed_argsort(word_ids)
        run_indices = np.empty(len(word_ids), np.int64)
        run_indices[order] = owners(
            np.diff(np.searchsorted(_take(word_ids, order), self.bounds))
        )
        return run_indices

    def rarest_last(self, word_ids: np.ndarray) -> np.ndarray:
        """Argsort words by descending count, bucketed by powers of two, and then by ID."""
        order = _packed_argsort(word_ids)
        tokens_per_run = np.diff(np.searchsorted(_take(word_ids, order), self.bounds))
        rarity = np.repeat(-np.frexp(self.counts)[1].astype(np.int8), tokens_per_run)
        return _take(order, np.argsort(rarity, kind="stable"))

    def choices(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the binary decisions at each tree level for tokens that have not reached a leaf.

        Each tuple holds the token indices, an odd hash of each token's class, the unigram log odds
        of that class's upper half, and whether the word is in the upper half.
        """
        token_indices, class_ids = np.arange(len(word_ids)), np.zeros(
            len(word_ids), np.int64
        )
        low, high, low_mass, high_mass = (
            self.bounds[:1],
            self.bounds[-1:],
            self.mass[:1],
            self.mass[-1:],
        )
        while (
            should_split := (high - low > 1) & _may_hold_tokens(len(low), class_ids)
        ).any():
            if not should_split.all():
                class_ids = _take(
                    np.where(should_split, should_split.cumsum() - 1, -1), class_ids
                )
                active_tokens, active_classes = np.flatnonzero(
                    class_ids >= 0
                ), np.flatnonzero(should_split)
                token_indices, word_ids, class_ids = (
                    _take(arr, active_tokens)
                    for arr in (token_indices, word_ids, class_ids)
                )
                low, high, low_mass, high_mass = (
                    _take(arr, active_classes)
                    for arr in (low, high, low_mass, high_mass)
                )

            split = np.interp((low_mass + high_mass) / 2, self.mass, self.bounds)
            split = np.rint(split).clip(low + 1, high - 1)
            split_mass = np.interp(split, self.bounds, self.mass)
            prior = np.log((high_mass - split_mass) / (split_mass - low_mass)).astype(
                np.float32
            )
            is_upper = word_ids >= _take(split.astype(word_ids.dtype), class_ids)
            # The split point uniquely identifies a class.
            class_hashes = mix64(split.astype(np.uint64)) | 1
            yield token_indices, _take(class_hashes, class_ids), _take(
                prior, class_ids
            ), is_upper

            class_ids += class_ids
            class_ids += is_upper
            child_bounds = (
                (low, split),
                (split, high),
                (low_mass, split_mass),
                (split_mass, high_mass),
            )
            low, high, low_mass, high_mass = (
                np.column_stack(pair).ravel() for pair in child_bounds
            )


@dataclass(frozen=True)
class EncodedTokens:
    """Tokens represented by their word IDs in `Classes` instead of their hashes."""

    numbers: np.ndarray
    endings: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model with one whole-word feature per context.

    Single-word contexts also get a suffix feature, which stays informative when the word is rare or
    out of vocabulary.
    """

    classes: Classes
    contexts: tuple[tuple[int, ...], ...]
    weights: np.ndarray

    @classmethod
    def untrained(cls, classes: Classes, contexts=CONTEXTS) -> "MaxEnt":
        return cls(classes, contexts, np.zeros(1 << _WEIGHT_BITS, np.float32))

    def log_probabilities(self, tokens: EncodedTokens) -> np.ndarray:
        """Return each token's natural log probability. Out-of-vocabulary words share one ID.

        Tokens are processed in word order, so that adjacent tokens share their classes and many of
        their weights. A decision with log odds x against it has probability
        exp(-max(x, 0)) / (1 + exp(-|x|)). The denominators lie between 1 and 2, so their product is
        numerically safe and each token needs only one logarithm.
        """
        order = self.classes.rarest_last(tokens.numbers)
        word_ids = _take(tokens.numbers, order)
        features = _take(self._features(tokens), order)
        exponents = np.zeros(len(order))
        denominators = np.ones(len(order))
        for token_indices, class_hashes, prior, is_upper in self._batches(
            word_ids, _SCORE_BATCH_SIZE
        ):
            weight_indices = (
                _weight_indices(_take_sorted(row, token_indices), class_hashes)
                for row in features
            )
            log_odds_against = reduce(
                iadd, (_take(self.weights, row) for row in weight_indices)
            )
            log_odds_against += prior
            log_odds_against *= 1 - 2 * is_upper.view(np.int8)
            indexer = _as_slice(token_indices) or token_indices
            exponents[indexer] -= np.maximum(log_odds_against, 0)
            denominators[indexer] *= np.add(
                1, np.exp(-np.abs(log_odds_against)), dtype=np.float64
            )
        log_probs = np.empty(len(order))
        log_probs[order] = exponents - np.log(denominators)
        return log_probs

    def descend(
        self, state: np.ndarray, tokens: EncodedTokens, learning_rate: float
    ) -> None:
        """Update `state` in place with one pass of sparse mini-batch gradient descent.

        Each entry stores a weight in its real part and its occurrence count in its imaginary part,
        so one read fetches both. The step size decays with that count and is damped by the count
        within the batch, so that the summed gradient of a frequent feature cannot overshoot.
        """
        features = self._features(tokens)
        for token_indices, class_hashes, prior, is_upper in self._batches(
            tokens.numbers, _TRAIN_BATCH_SIZE
        ):
            weight_indices = _weight_indices(
                _take_sorted(features, token_indices), class_hashes
            )
            previous_state = _take(state, weight_indices)
            np.add.at(state.imag, weight_indices.ravel(), np.float32(1))
            counts = _take(state, weight_indices).imag.copy()
            gradient = (
                is_upper
                - (1 + np.tanh((prior + previous_state.sum(axis=0).real) / 2)) / 2
            )
            # Use in-place operations to keep the batch's weights in the CPU cache.
            damping = counts - previous_state.imag
            damping *= len(weight_indices) / 4
            inverse_step = np.sqrt(np.add(counts, 16, out=counts), out=counts)
            inverse_step /= learning_rate
            inverse_step += damping
            np.add.at(
                state.real,
                weight_indices.ravel(),
                np.divide(gradient, inverse_step, out=inverse_step).ravel(),
            )

    def _features(self, tokens: EncodedTokens) -> np.ndarray:
        """Return 64-bit feature hashes, with one row per feature and one column per token."""
        feature_specs = [(tokens.numbers, distances) for distances in self.contexts]
        feature_specs += [
            (tokens.endings, distances)
            for distances in self.contexts
            if len(distances) == 1
        ]
        features = np.empty((len(feature_specs), len(tokens.numbers)), np.uint64)
        for row, (values, distances) in enumerate(feature_specs):
            hashes = np.full(1, row + 1, np.uint64)
            for distance in distances:
                lagged = np.roll(values, distance).astype(np.uint64) + 1
                lagged[
                    ranges(
                        tokens.bounds[:-1], np.diff(tokens.bounds).clip(max=distance)
                    )
                ] = 0
                hashes = mix64(hashes * GOLDEN_GAMMA + lagged)
            features[row] = hashes
        return features

    def _batches(
        self, word_ids: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the decisions from `Classes.choices` in batches of at most `batch_size`."""
        for level in self.classes.choices(word_ids):
            for start in range(0, len(level[0]), batch_size):
                yield tuple(arr[start : start + batch_size] for arr in level)
