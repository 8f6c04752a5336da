"""SentencePiece vocabulary loading and subword segmentation lattices."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from areal.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    owners,
    pack,
    ranges,
    unpack_buffers,
)

SPACE = ord(" ")

_ROOT_STATE = 1


@dataclass(frozen=True)
class Vocabulary:
    """The bytes, log weight and single-character flag of each piece ID, plus a trie of the pieces.

    `steps` holds the transition into each non-root state, encoded as `state * 256 + byte`.
    `piece_at[state]` is the ID of the piece that ends at that state, or -1 if there is none.
    """

    surfaces: pa.Array
    weights: np.ndarray
    is_character: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    steps: np.ndarray
    piece_at: np.ndarray

    @cached_property
    def moves(self) -> np.ndarray:
        """The trie's transition table (0 means no transition). Built lazily because it is large."""
        num_states = len(self.piece_at)
        transition_table = np.zeros(num_states * 256, np.min_scalar_type(num_states))
        transition_table[self.steps] = np.arange(_ROOT_STATE + 1, num_states)
        return transition_table

    def decode(self, ids: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Decode each row of piece IDs to bytes, stripping the leading space added by encoding."""
        data, offsets = unpack_buffers(self.surfaces.take(ids))
        offsets = offsets[row_offsets]
        row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
        leading_spaces = row_starts[data[row_starts] == SPACE]
        return pack(
            np.delete(data, leading_spaces),
            offsets - np.searchsorted(leading_spaces, offsets),
        )


def load_vocabulary(model_file: str, alpha: float = 1.0) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, no normalization and splitting on spaces.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    `alpha`. BPE models store ranks, which are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    probe = " ﬁ  Ａ\t\U000f0000"
    ids = range(model.get_piece_size())
    pieces = [model.id_to_piece(n).replace("▁", " ") for n in ids]
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [n for n in ids if not any(check(n) for check in special_checks)]
    adds_prefix_space = pieces[model.encode("a")[0]].startswith(" ")
    splits_on_spaces = not any(" " in pieces[n].lstrip(" ") for n in normal_ids)
    if not (
        adds_prefix_space
        and splits_on_spaces
        and model.decode(model.encode(probe)) == probe
    ):
        raise ValueError(
            f"{model_file} does not encode texts losslessly and word by word"
        )

    byte_ids = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    surfaces = {n: pieces[n].encode() for n in normal_ids}
    transitions, piece_at = _build_trie(surfaces)
    surfaces |= {n: bytes([byte]) for byte, n in enumerate(byte_ids)}
    surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()

    scores = np.array([model.get_score(n) for n in ids])
    if (scores == np.rint(scores)).all():
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(zipf_weights / zipf_weights[normal_ids].sum())
    scores[byte_ids] = scores[normal_ids].min()
    return Vocabulary(
        pa.array([surfaces.get(n, b"") for n in ids], pa.large_binary()),
        alpha * scores,
        np.array([len(piece) == 1 for piece in pieces]),
        byte_ids,
        model.unk_id(),
        transitions,
        piece_at,
    )


def _build_trie(surfaces: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    transitions, terminals = {}, {}
    for piece_id, surface in surfaces.items():
        state = _ROOT_STATE
        for byte in surface:
            state = transitions.setdefault(
                state * 256 + byte, len(transitions) + _ROOT_STATE + 1
            )
        terminals[state] = piece_id
    piece_at = np.full(len(transitions) + _ROOT_STATE + 1, -1, np.int32)
    piece_at[list(terminals)] = list(terminals.values())
    return np.array(list(transitions)), piece_at


class Lattice:
    """A segmentation lattice whose edges are pieces with log transition probabilities.

    Pieces never cross word boundaries, so a text's lattice is the concatenation of its word
    lattices. A node is a (word, remaining bytes) pair. Nodes are ordered by remaining bytes, so one
    backward pass sums the path weights for all words at once. A node's outgoing edges range from
    `first[node]` to `first[node + 1]`, exclusive.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = unpack_buffers(words)
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        self._rank = np.argsort(longest_first)
        level_sizes = np.cumsum(np.bincount(np.diff(offsets))[::-1])[::-1]
        self._levels = lengths_to_offsets(level_sizes)
        remaining_bytes = owners(level_sizes)
        rank = ranges(0, level_sizes)

        positions = offsets[1:][longest_first][rank] - remaining_bytes
        self.source, self.piece, self.size = _build_lattice_edges(
            data, positions, remaining_bytes, vocabulary
        )
        out_degree = np.bincount(self.source, minlength=len(remaining_bytes))
        self.first = lengths_to_offsets(out_degree)
        target = (
            self._levels[remaining_bytes[self.source] - self.size] + rank[self.source]
        )

        edge_scores = vocabulary.weights[self.piece]
        backward_scores = np.zeros(len(remaining_bytes))
        for start, end in zip(
            self._levels[1:-1].tolist(), self._levels[2:].tolist(), strict=True
        ):
            edges = slice(self.first[start], self.first[end])
            edge_scores[edges] += backward_scores[target[edges]]
            edge_offsets = self.first[start:end] - edges.start
            backward_scores[start:end] = np.logaddexp.reduceat(
                edge_scores[edges], edge_offsets
            )
        # An edge's probability must not round to 1 if its node has other outgoing edges.
        clipped_log_probs = np.minimum(
            edge_scores - backward_scores[self.source], -np.finfo(float).eps
        )
        self.log_chance = np.where(out_degree[self.source] > 1, clipped_log_probs, 0)
        self._chance = np.exp(self.log_chance)
        self._chance[self.first[1:] - 1] = np.inf

    def walk(
        self,
        words: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        salts: np.ndarray,
    ):
        """Sample a segmentation of each word between the byte offsets `positions` and `ends`.

        Yields the positions and sampled edges at each step. Each random draw depends only on its
        salt and position, not on the other words in the batch.
        """
        rank = self._rank[words]
        while len(active := np.flatnonzero(positions < ends)):
            rank = rank[active]
            positions = positions[active]
            ends = ends[active]
            salts = salts[active]
            edges = self.first[self._levels[ends - positions] + rank]
            draws = (
                mix64(salts + positions.view(np.uint64) * GOLDEN_GAMMA) >> 11
            ).view(np.int64) * 2.0**-53
            draws -= self._chance[edges]
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] -= self._chance[edges[pending]]
                pending = pending[draws[pending] >= 0]
            yield positions, edges
            positions = positions + self.size[edges]


def _build_lattice_edges(
    data: np.ndarray,
    positions: np.ndarray,
    remaining_bytes: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, ...]:
    """Return the source node, piece ID and byte length of every edge.

    Edges are sorted by node, then by descending length, which usually puts the most likely first.
    """
    nodes = np.flatnonzero(remaining_bytes)
    edges_by_length = []
    needs_fallback = remaining_bytes > 0
    state = np.full(len(nodes), _ROOT_STATE)
    while len(nodes):
        length = len(edges_by_length) + 1
        state = vocabulary.moves[
            state * 256 + data[positions[nodes] + length - 1]
        ].astype(np.int64)
        piece_ids = vocabulary.piece_at[state]
        hits = np.flatnonzero(piece_ids >= 0)
        sources, piece_ids = nodes[hits], piece_ids[hits]
        edges_by_length.append(
            (sources, piece_ids, np.full(len(hits), length, np.int16))
        )
        needs_fallback[sources[vocabulary.is_character[piece_ids]]] = False
        active = np.flatnonzero((state > 0) & (remaining_bytes[nodes] > length))
        nodes, state = nodes[active], state[active]
    nodes = np.flatnonzero(needs_fallback)
    fallback = (
        nodes,
        vocabulary.byte_ids[data[positions[nodes]]],
        np.ones(len(nodes), np.int16),
    )
    sources, piece_ids, lengths = map(
        np.concatenate, zip(*reversed(edges_by_length), fallback, strict=True)
    )
    order = np.argsort(sources, kind="stable")
    return sources[order], piece_ids[order], lengths[order]
