"""Detect credentials in text, matching all rules in one pass of a combined byte-level automaton."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areal.llm.arrays import lists
from areal.llm.automaton import (
    SEPARATOR,
    Automaton,
    reversed_match,
    compile_search_automaton,
)
from areal.llm.stages import broadcast_model
from areal.llm.texts import iter_chunks, select_id_and_text, concat_texts
from areal.sources.tables import spread


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports matches of `pattern` whose `group` has at least `min_length` bytes.

    Prefer `min_length` to a counted repetition: it adds no automaton states, whereas a counted
    repetition multiplies them.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


# Assignments to credential-like names, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Credentials identified by a documented prefix or format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN (RSA |DSA |EC |OPENSSH |ENCRYPTED )?PRIVATE KEY-----",
    ),
    SecretRule(
        "api_token",
        r"(gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|eyJhbGci)(\.?[\w-])+",
        24,
    ),
    SecretRule("url_password", r"://[\w.%-]+:[\w.%!$*+=-]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and `secrets`: a `kind` with `start` and `end` in code points.

    Each rule yields leftmost-longest, non-overlapping matches. A match that is too short is dropped
    but still consumes its span. Matches of different rules may overlap. Secrets are sorted by start
    offset, then by rule order. Null and empty texts have no secrets. Each row is scanned in full
    and independently, regardless of its id.
    """
    broadcast_scanner = broadcast_model(docs.sparkSession, compile_rules(rules))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            secrets = broadcast_scanner.value.scan(chunk["text"])
            yield pa.record_batch({"doc_id": chunk["doc_id"], "secrets": secrets})

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return spread(select_id_and_text(docs)).mapInArrow(scan_partition, schema)


@dataclass(frozen=True)
class SecretScanner:
    """Compiled rules. The combined automaton finds match ends; only those matches are rescanned."""

    rules: tuple[SecretRule, ...]
    combined: Automaton
    backwards: tuple[Automaton, ...]

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the secrets found in each text."""
        data, offsets = concat_texts(texts, after=SEPARATOR)
        states = self.combined.run(data)
        accept_positions = np.flatnonzero(
            self.combined.accepts.any(axis=1).take(states)
        )
        rule_mask = self.combined.accepts[states[accept_positions]]
        raw_bytes = data.tobytes()
        matches = sorted(
            (start, rule_index, end)
            for rule_index in np.flatnonzero(rule_mask.any(axis=0))
            for start, end in self._matches(
                rule_index, raw_bytes, accept_positions[rule_mask[:, rule_index]] + 1
            )
        )
        starts, rule_indices, ends = np.array(matches, np.int64).reshape(-1, 3).T

        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        byte_positions = np.stack(
            [offsets[np.searchsorted(offsets, starts, "right") - 1], starts, ends]
        )
        text_start, start, end = byte_positions - np.searchsorted(
            continuation_positions, byte_positions
        )
        kinds = pa.array([rule.kind for rule in self.rules], pa.string()).take(
            rule_indices
        )
        secrets = pa.record_batch(
            {"kind": kinds, "start": start - text_start, "end": end - text_start}
        )
        return lists(secrets.to_struct_array(), np.searchsorted(starts, offsets))

    def _matches(
        self, rule_index: int, raw_bytes: bytes, ends: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        rule, previous_end = self.rules[rule_index], 0
        for start, end in sorted(
            _find_longest_matches(self.backwards[rule_index], raw_bytes, ends).items()
        ):
            if start >= previous_end:
                previous_end, value = end, raw_bytes[start:end]
                if rule.group:
                    value = (
                        re.fullmatch(rule.pattern.encode(), value)[rule.group] or b""
                    )
                if len(value) >= rule.min_length:
                    yield start, end


def compile_rules(rules: Sequence[SecretRule]) -> SecretScanner:
    """Compile a combined automaton, plus a small reverse one per rule to find match starts."""
    patterns = [rule.pattern for rule in rules]
    return SecretScanner(
        tuple(rules),
        compile_search_automaton(patterns),
        tuple(map(reversed_match, patterns)),
    )


def _find_longest_matches(
    reverse_dfa: Automaton, raw_bytes: bytes, ends: np.ndarray
) -> dict[int, int]:
    """Map each match start to the largest offset in `ends` that a match from there reaches.

    Scans backwards from all ends in a single pass. Runs that converge on the same state find the
    same starts from then on, so only the run with the largest end offset is kept.
    """
    transitions = reverse_dfa.moves.tolist()
    accepts = reverse_dfa.accepts[:, 0].tolist()
    is_live = reverse_dfa.alive.tolist()
    pending_ends = ends.tolist()
    active_runs = {}
    end_by_start = {}
    while pending_ends or active_runs:
        if not active_runs:
            position = pending_ends[-1]
        if pending_ends and pending_ends[-1] == position:
            active_runs.setdefault(0, pending_ends.pop())
        position -= 1
        # Before the first text, index -1 wraps around to the last text's trailing separator.
        symbol = reverse_dfa.classes[raw_bytes[position]]
        next_runs = {}
        for state, end in active_runs.items():
            if is_live[state := transitions[state][symbol]]:
                next_runs.setdefault(state, end)
                if accepts[state]:
                    end_by_start.setdefault(position, end)
        active_runs = next_runs
    return end_by_start
