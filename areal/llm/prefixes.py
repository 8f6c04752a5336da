"""Prefix filtering with token combinations (Wang et al., "Local similarity search", 2016).

Tokens are sorted from rare to frequent and bucketed into frequency classes. Class k is indexed by
combinations of k tokens, so the rarest class is indexed by single tokens. To limit the number of
combinations, frequent classes are hashed into groups and tokens are combined only within a group.

If two prefixes share no combination, all but k - 1 tokens of each group are missing from the other
set. Those tokens make up the prefix's *coverage*. A prefix is extended until its coverage exceeds
the number of tokens that a similar set may be missing.
"""

from dataclasses import dataclass

import numpy as np

from areal.llm.arrays import GOLDEN_GAMMA, mix64, ranges, find_run_starts


@dataclass(frozen=True)
class PrefixScheme:
    """A prefix-filtering signature scheme for set similarity.

    `percent` is the minimum Jaccard similarity as a percentage. `limits` holds the maximum token
    count of each frequency class except the last, which is unbounded.
    """

    percent: int
    limits: tuple[int, ...]

    def least_overlap(self, set_size):
        """Return the minimum overlap between a set of `set_size` tokens and any similar set."""
        return -(-set_size * self.percent // 100)

    def signatures(
        self, tokens: np.ndarray, counts: np.ndarray, set_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and their overlap bounds.

        Similar sets share at least one signature. `tokens` holds only the tokens that also occur in
        other sets, while `set_size` counts all of them. Each bound is the maximum overlap with a
        set that shares that signature but no earlier one.
        """
        order = np.lexsort((tokens, counts))
        tokens, classes = tokens[order], 1 + np.searchsorted(self.limits, counts[order])
        # A pair is matched using the group count of its larger set.
        bit_lengths = range(
            set_size.bit_length(), (set_size * 100 // self.percent).bit_length() + 1
        )
        signature_batches = [
            batch
            for num_groups in sorted(
                {self._group_count(bit_length) for bit_length in bit_lengths}
            )
            for batch in self._combinations(tokens, classes, set_size, num_groups)
        ]
        signatures, max_overlaps = map(
            np.concatenate, zip(*signature_batches, strict=True)
        )
        order = np.lexsort((-max_overlaps, signatures))
        order = order[find_run_starts(signatures[order])]
        return signatures[order].view(np.int64), max_overlaps[order]

    def _group_count(self, bit_length: int) -> int:
        """Return the number of groups per class.

        Targets a few prefix tokens per group, capped so a prefix can always reach enough coverage.
        """
        min_size = 1 << bit_length - 1
        uncovered_per_group = max(sum(range(len(self.limits) + 1)), 1)
        max_uncovered = self.least_overlap(self.least_overlap(min_size)) - 1
        return min(
            min_size * (100 - self.percent) // 200, max_uncovered // uncovered_per_group
        )

    def _combinations(
        self, tokens: np.ndarray, classes: np.ndarray, set_size: int, num_groups: int
    ):
        """Yield signatures and overlap bounds by combination size. Tiny sets are not grouped."""
        arity = classes if num_groups else np.ones_like(classes)
        group_ids = arity * num_groups + (tokens % max(num_groups, 1)).astype(np.int64)
        group_order = np.argsort(group_ids, kind="stable")
        rank_in_group = ranges(
            0, np.diff(find_run_starts(group_ids[group_order]), append=len(group_ids))
        )
        positions = np.argsort(group_order)
        covering_indices = np.flatnonzero(rank_in_group[positions] >= arity - 1)
        covering_indices = covering_indices[
            : len(tokens) - self.least_overlap(set_size) + 1
        ]

        # Combine each token that adds coverage with the preceding tokens in its group.
        signatures = mix64(tokens[covering_indices])
        max_overlaps = len(tokens) - np.arange(len(covering_indices))
        positions = positions[covering_indices]
        num_needed = arity[covering_indices] - 1
        while len(positions):
            yield signatures[num_needed == 0], max_overlaps[num_needed == 0]
            fanout = np.where(num_needed > 0, rank_in_group[positions], 0)
            positions = ranges(positions - fanout, fanout)
            signatures = mix64(
                np.repeat(signatures, fanout) * GOLDEN_GAMMA
                + tokens[group_order[positions]]
            )
            max_overlaps = np.repeat(max_overlaps, fanout)
            num_needed = np.repeat(num_needed - 1, fanout)
