"""Normalize leetspeak, letter spacing and repeated characters with a noisy-channel model.

Every character can be kept, and some can be replaced with a letter or deleted, each at a cost.
Viterbi decoding selects the sequence that minimizes the sum of these edit costs and the cost of the
resulting words under a character 4-gram language model. Costs are in hundredths of a nat.
"""

import unicodedata
from array import array
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areal.llm.arrays import lengths_to_offsets, ranges, find_run_starts
from areal.llm.texts import concat_texts

# Maps special characters, digits and Cyrillic homoglyphs to the Latin letters they can represent.
LOOKALIKES = {
    **{"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"},
    **{"@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "*": "aeiou"},
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"},
}

# Edit costs of the channel model.
_COST_LOOKALIKE_AS_LETTER = 150
_COST_SIGN_BEFORE_LETTER = 600
_COST_SIGN_ELSEWHERE = 150
_COST_DROP_DOUBLE = 700
_COST_DROP_REPEATED = 30
_COST_DROP_SPACING = 100
_COST_DROP_INNER_PUNCTUATION = 400
_INFINITE_COST = np.iinfo(np.int16).max

# The language model has 32 symbols: 0 for separators, then a-z, then five for all other letters.
_NUM_SYMBOLS = 32
_CONTEXT_LENGTH = 3
_NUM_STATES = _NUM_SYMBOLS**_CONTEXT_LENGTH
NUM_NGRAMS = _NUM_STATES * _NUM_SYMBOLS
_LOOKALIKE, _BLANK = 32, 64

_MAX_SPACING = 3
_PADDING = b"\n" * (_MAX_SPACING + 1)
_LOOKALIKE_CODE_POINTS = np.array(sorted(map(ord, LOOKALIKES)), np.uint32)
_LOOKALIKE_LETTERS = np.array(
    [LOOKALIKES[chr(code_point)] for code_point in _LOOKALIKE_CODE_POINTS]
)[:, None].view(np.uint32)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to model symbol, with lookalike and whitespace flags."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    is_letter = np.char.isalpha(code_points.view("U1"))
    is_letter[:0x2000] |= [
        unicodedata.category(chr(code_point))[0] == "M" for code_point in range(0x2000)
    ]
    char_classes = np.where(is_letter, 27 + code_points % 5, 0).astype(np.uint8)
    char_classes[ord("a") : ord("z") + 1] = range(1, 27)
    char_classes[_LOOKALIKE_CODE_POINTS] |= _LOOKALIKE
    char_classes[np.char.isspace(code_points.view("U1"))] |= _BLANK
    return char_classes


def count_ngrams(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    """Count the occurrences of each symbol 4-gram in `texts`."""
    symbols = (char_classes.take(_to_code_points(texts)[0]) % _NUM_SYMBOLS).astype(
        np.int32
    )
    bigrams = symbols[:-1] * _NUM_SYMBOLS + symbols[1:]
    return np.bincount(
        bigrams[:-2] * _NUM_SYMBOLS**2 + bigrams[2:], minlength=NUM_NGRAMS
    )


@dataclass(frozen=True)
class Restorer:
    """Noisy-channel decoder for obfuscated text.

    `kinds` is the character class lookup table. `costs[state * 32 + symbol]` is the language model
    cost of a symbol, where the state encodes the previous three symbols of the current word.
    """

    kinds: np.ndarray
    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, char_classes: np.ndarray) -> "Restorer":
        """Estimate the language model from `count_ngrams` output, with Witten-Bell smoothing."""
        histories = np.arange(_NUM_STATES)
        states = np.zeros(_NUM_STATES, np.int64)
        for lag in reversed(range(_CONTEXT_LENGTH)):
            states = _after(states, histories // _NUM_SYMBOLS**lag % _NUM_SYMBOLS)
        transition_counts = np.zeros((_NUM_STATES, _NUM_SYMBOLS))
        np.add.at(transition_counts, states, counts.reshape(_NUM_STATES, _NUM_SYMBOLS))
        transition_counts[0, 0] = 0

        probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
        for context_length in range(_CONTEXT_LENGTH + 1):
            ngram_counts = transition_counts.reshape(
                -1, _NUM_SYMBOLS**context_length, _NUM_SYMBOLS
            ).sum(axis=0)
            num_successors = np.maximum(
                (ngram_counts > 0).sum(axis=1, keepdims=True), 1
            )
            backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
            probs = (ngram_counts + num_successors * backoff_probs) / (
                ngram_counts.sum(axis=1, keepdims=True) + num_successors
            )
        # Additional separators between words have no cost.
        probs[0, 0] = 1
        return cls(char_classes, np.rint(-100 * np.log(probs)).astype(np.int16).ravel())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely decoding, lowercased, with non-ASCII non-letters as spaces."""
        code_points, offsets = _to_code_points(texts)
        char_classes = self.kinds.take(code_points)
        positions, candidates, edit_costs = _lattice(code_points, char_classes)
        restored = np.where(
            (code_points > 127) & (char_classes % _NUM_SYMBOLS == 0),
            np.uint32(ord(" ")),
            code_points,
        )
        best_options = self._viterbi(
            positions,
            self.kinds[candidates] % _NUM_SYMBOLS,
            edit_costs,
            char_classes % _NUM_SYMBOLS,
        )
        changed = np.flatnonzero(best_options)
        restored[positions[changed]] = candidates[changed, best_options[changed]]

        dropped = positions[best_options == edit_costs.shape[1] - 1]
        text = np.delete(restored, dropped).tobytes().decode("utf-32-le")
        offsets, pad_length = (
            offsets - np.searchsorted(dropped, offsets)
        ).tolist(), len(_PADDING)
        restored_texts = [
            text[start + pad_length : end - pad_length]
            for start, end in pairwise(offsets)
        ]
        return pa.array(restored_texts, pa.string())

    def _viterbi(
        self,
        positions: np.ndarray,
        symbols: np.ndarray,
        edit_costs: np.ndarray,
        input_symbols: np.ndarray,
    ) -> np.ndarray:
        """Return the best option at each position, vectorizing across runs of adjacent positions.

        All paths converge at a separator with no alternative, so splitting a run there preserves
        optimality. Between such separators a run is decoded in full, regardless of its length.
        """
        is_separator = (
            (symbols[:, 0] == 0)
            & (edit_costs[:, 1] == _INFINITE_COST)
            & (edit_costs[:, -1] == _INFINITE_COST)
        )
        run_ids = (
            positions
            - np.arange(len(positions))
            + lengths_to_offsets(is_separator)[:-1]
        )
        row = find_run_starts(run_ids)
        is_run_start = np.zeros(len(positions) + 1, bool)
        is_run_start[row] = is_run_start[-1] = True
        state = path_cost = np.zeros(len(row), np.int64)
        for lag in range(_CONTEXT_LENGTH, 0, -1):
            state = _after(state, input_symbols[positions[row] - lag])

        # Store backpointers in a flat buffer, since long runs have many steps with few paths each.
        backpointers, step_sizes = array("i"), array("q")
        while len(row):
            parent, option = np.nonzero(edit_costs[row] != _INFINITE_COST)
            row = row[parent]
            state = state[parent]
            emits_symbol = option < edit_costs.shape[1] - 1
            symbol = symbols[row, option]
            lm_cost = emits_symbol * self.costs[state * _NUM_SYMBOLS + symbol]
            path_cost = path_cost[parent] + edit_costs[row, option] + lm_cost
            state = np.where(emits_symbol, _after(state, symbol), state)
            # Keep the lowest-cost path into each state, or the lowest overall at the end of a run.
            is_run_end = is_run_start[row + 1]
            group_key = row * _NUM_STATES + np.where(is_run_end, 0, state)
            order = np.argsort(group_key, kind="stable")
            ranks = path_cost[order] * len(order) + order
            best = np.minimum.reduceat(ranks, find_run_starts(group_key[order])) % len(
                order
            )
            finished = best[is_run_end[best]]
            active = best[~is_run_end[best]]
            best = np.concatenate([active, finished])
            survivors = np.array([row[best], option[best], parent[best]], np.intc)
            backpointers.frombytes(survivors.tobytes())
            step_sizes.extend((len(active), survivors.size))
            row = row[active] + 1
            state = state[active]
            path_cost = path_cost[active]

        best_options = np.zeros(len(positions), np.int64)
        path = np.empty(0, np.int64)
        remaining = np.frombuffer(backpointers, np.intc)
        while step_sizes:
            size, active = step_sizes.pop(), step_sizes.pop()
            remaining, (row, option, parent) = remaining[:-size], remaining[
                -size:
            ].reshape(3, -1)
            path = np.concatenate([path, np.arange(active, len(row))])
            best_options[row[path]], path = option[path], parent[path]
        return best_options


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and text offsets, padded so decoding never crosses texts."""
    lowercased = pc.utf8_lower(texts)
    data, _ = concat_texts(lowercased, _PADDING, _PADDING)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        pc.utf8_length(lowercased).to_numpy() + 2 * len(_PADDING)
    )


def _after(state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    return np.where(symbol > 0, (state * _NUM_SYMBOLS + symbol) % _NUM_STATES, 0)


def _lattice(
    code_points: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build the decoding lattice: positions, candidate characters and their edit costs.

    Only ambiguous positions and the three after each are included, since all paths share one state
    elsewhere. The first option keeps a character and the last drops it.
    """
    is_letter = char_classes % _NUM_SYMBOLS > 0
    is_word_char = char_classes % _BLANK > 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    gap_starts = ends[:-1]
    gap_lengths = starts[1:] - ends[:-1]

    drop_costs = np.full(len(code_points), _INFINITE_COST, np.int16)
    drop_costs[gap_starts[(gap_lengths == 1) & (char_classes[gap_starts] < _BLANK)]] = (
        _COST_DROP_INNER_PUNCTUATION
    )
    is_single_char = ends - starts == 1
    between_single_chars = np.pad(
        is_single_char[:-1] & is_single_char[1:] & (gap_lengths <= _MAX_SPACING), 1
    )
    is_spacing = between_single_chars[1:-1] & (
        between_single_chars[:-2] | between_single_chars[2:]
    )
    drop_costs[ranges(gap_starts[is_spacing], gap_lengths[is_spacing])] = (
        _COST_DROP_SPACING
    )

    # Only substitute lookalikes that are spaced out or at most two other lookalikes from a letter.
    lookalike_positions = np.flatnonzero(char_classes & _LOOKALIKE)
    is_substitutable = (drop_costs[lookalike_positions - 1] == _COST_DROP_SPACING) | (
        drop_costs[lookalike_positions + 1] == _COST_DROP_SPACING
    )
    for direction in (-1, 1):
        neighbors = lookalike_positions[:, None] + direction * np.arange(
            1, _CONTEXT_LENGTH + 1
        )
        is_substitutable |= (
            np.logical_and.accumulate(is_word_char[neighbors], axis=1)
            & is_letter[neighbors]
        ).any(axis=1)
    lookalike_positions = lookalike_positions[is_substitutable]

    can_be_letter = is_letter.copy()
    can_be_letter[lookalike_positions] = True
    repeats = (
        np.flatnonzero(can_be_letter[1:] & (code_points[1:] == code_points[:-1])) + 1
    )
    is_elongated = (code_points[repeats] == code_points[repeats + 1]) | (
        code_points[repeats] == code_points[repeats - 2]
    )
    drop_costs[repeats] = np.where(is_elongated, _COST_DROP_REPEATED, _COST_DROP_DOUBLE)

    in_lattice = drop_costs != _INFINITE_COST
    in_lattice[lookalike_positions] = True
    in_lattice[
        np.flatnonzero(in_lattice)[:, None] + np.arange(1, _CONTEXT_LENGTH + 1)
    ] = True
    positions = np.flatnonzero(in_lattice)
    candidates = np.zeros((len(positions), _LOOKALIKE_LETTERS.shape[1] + 2), np.uint32)
    edit_costs = np.full(candidates.shape, _INFINITE_COST, np.int16)
    candidates[:, 0], edit_costs[:, 0], edit_costs[:, -1] = (
        code_points[positions],
        0,
        drop_costs[positions],
    )

    rows = np.searchsorted(positions, lookalike_positions)
    letters = _LOOKALIKE_LETTERS[
        np.searchsorted(_LOOKALIKE_CODE_POINTS, code_points[lookalike_positions])
    ]
    candidates[rows, 1:-1], edit_costs[rows, 1:-1] = letters, np.where(
        letters, _COST_LOOKALIKE_AS_LETTER, _INFINITE_COST
    )
    keep_costs = np.where(
        is_letter[lookalike_positions + 1],
        _COST_SIGN_BEFORE_LETTER,
        _COST_SIGN_ELSEWHERE,
    )
    edit_costs[rows, 0] = np.where(is_letter[lookalike_positions], 0, keep_costs)
    return positions, candidates, edit_costs
