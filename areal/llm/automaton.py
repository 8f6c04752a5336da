"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and `(?i)`.
They match UTF-8 bytes; case folding and classes such as `\\w` are ASCII-only.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so no match can span it.
SEPARATOR = b"\xff"

_TEXT_BYTES = bytes(range(SEPARATOR[0]))
_LANE_BYTES = 256
_SINGLE_BYTE_OPCODES = (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY)


@dataclass(frozen=True)
class Automaton:
    """A DFA in which `moves[state, classes[byte]]` is the next state.

    State 0 is the start state, and `accepts[state, n]` is true if the state accepts pattern n.
    `alive` is false for dead states, from which no accepting state is reachable.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray
    alive: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that run in lockstep, each speculatively from the start
        state. A lane whose actual entry state differs is then rerun until the two runs converge.
        """
        padded = data.tobytes() + SEPARATOR * (-len(data) % _LANE_BYTES)
        symbols = np.frombuffer(padded.translate(self.classes), np.uint8)
        symbols = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        transitions = self.moves.ravel()
        num_classes = self.moves.shape[1]
        states = np.empty(symbols.shape, transitions.dtype)
        entry_states = state = np.zeros(symbols.shape[1], transitions.dtype)
        for step in range(_LANE_BYTES):
            states[step] = state = transitions.take(state * num_classes + symbols[step])
        while len(lanes := np.flatnonzero(entry_states[1:] != states[-1, :-1]) + 1):
            entry_states[lanes] = state = states[-1, lanes - 1]
            for step in range(_LANE_BYTES):
                state = transitions.take(state * num_classes + symbols[step, lanes])
                diverged = state != states[step, lanes]
                lanes, state = lanes[diverged], state[diverged]
                if not len(lanes):
                    break
                states[step, lanes] = state
        return states.T.ravel()[: len(data)]


def compile_search_automaton(patterns: Sequence[str]) -> Automaton:
    """Compile an unanchored DFA that accepts wherever a match of any pattern ends."""
    nfa = _Nfa(patterns, backwards=False)
    nfa.steps[0].append((frozenset(range(256)), 0))
    return _minimize(*_determinize(nfa))


def reversed_match(pattern: str) -> Automaton:
    """Compile a reverse DFA that scans back from a match's end and accepts at possible starts."""
    return _minimize(*_determinize(_Nfa([pattern], backwards=True)))


class _Nfa:
    """A Thompson NFA with byte-set transitions in `steps` and epsilon transitions in `skips`."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        self.steps = defaultdict(list)
        self.skips = defaultdict(list)
        self.size = 1
        self._backwards = backwards
        self.finals = []
        for pattern in patterns:
            parsed = _parser.parse(pattern.encode())
            if parsed.getwidth()[0] == 0:
                raise ValueError(f"{pattern!r} matches the empty text")
            self.finals.append(
                self._sequence(parsed, self._after(0), parsed.state.flags)
            )

    def closure(self, node: int) -> np.ndarray:
        """Return the epsilon closure of `node` as a bitmask."""
        visited, stack = {node}, [node]
        while stack:
            unvisited = set(self.skips[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return np.packbits([other in visited for other in range(self.size)])

    def _after(self, *nodes: int) -> int:
        for node in nodes:
            self.skips[node].append(self.size)
        self.size += 1
        return self.size - 1

    def _sequence(self, subpattern, node: int, flags: int) -> int:
        for opcode, value in (
            reversed(subpattern.data) if self._backwards else subpattern.data
        ):
            if opcode in _SINGLE_BYTE_OPCODES:
                regex = _compiler.compile(
                    _parser.SubPattern(subpattern.state, [(opcode, value)]), flags
                )
                byte_set = frozenset(
                    match.start() for match in regex.finditer(_TEXT_BYTES)
                )
                self.steps[node].append((byte_set, node := self._after()))
            elif opcode is _parser.SUBPATTERN and not value[2]:
                node = self._sequence(value[3], node, flags | value[1])
            elif opcode is _parser.BRANCH:
                ends = [
                    self._sequence(branch, self._after(node), flags)
                    for branch in value[1]
                ]
                node = self._after(*ends)
            elif opcode is _parser.MAX_REPEAT:
                node = self._repeat(*value, node, flags)
            else:
                raise ValueError(f"{opcode} cannot be compiled into an automaton")
        return node

    def _repeat(
        self, min_count: int, max_count: int, subpattern, node: int, flags: int
    ) -> int:
        for _ in range(min_count):
            node = self._sequence(subpattern, node, flags)
        if max_count is _parser.MAXREPEAT:
            loop = self._after(node)
            self.skips[self._sequence(subpattern, loop, flags)].append(loop)
            return self._after(loop)
        exits = [node]
        for _ in range(max_count - min_count):
            exits.append(self._sequence(subpattern, self._after(exits[-1]), flags))
        return self._after(*exits)


def _determinize(nfa: _Nfa) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    byte_sets = {byte_set for edges in nfa.steps.values() for byte_set, _ in edges}
    membership = [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    classes = np.unique(membership, axis=0, return_inverse=True)[1].tolist()
    # Subsets are bitmasks; `targets[node, symbol]` is the subset reached from `node` on `symbol`.
    targets = np.zeros((nfa.size, max(classes) + 1, len(nfa.closure(0))), np.uint8)
    for node, edges in nfa.steps.items():
        for byte_set, next_node in edges:
            targets[node, [classes[byte] for byte in byte_set]] |= nfa.closure(
                next_node
            )
    subsets = [nfa.closure(0).tobytes()]
    transitions = []
    accepts = []
    state_ids = {subsets[0]: 0}
    for subset in subsets:
        members = np.unpackbits(np.frombuffer(subset, np.uint8), count=nfa.size).view(
            bool
        )
        row = (
            np.bitwise_or.reduce(targets[members])
            .view(f"V{len(subset)}")
            .ravel()
            .tolist()
        )
        for target in row:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in row])
        accepts.append(members[nfa.finals])
    return bytes(classes), np.array(transitions), np.array(accepts)


def _minimize(
    classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm, splitting groups until their states are equivalent."""
    signatures, num_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures]
        )
        if len(group_ids) == num_groups:
            break
        signatures, num_groups = np.column_stack([groups, groups[transitions]]), len(
            group_ids
        )
    representatives = np.unique(groups, return_index=True)[1]
    transitions = groups[transitions[representatives]].astype(np.int32)
    accepts = accepts[representatives]
    alive = accepts.any(axis=1) | (transitions != np.arange(num_groups)[:, None]).any(
        axis=1
    )
    return Automaton(classes, transitions, accepts, alive)
