"""Suffix arrays and longest previous factor (LPF) arrays over a single task's symbols (bytes or word hashes).

Per Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications" (2008), a suffix's longest
earlier match is one of two candidates: the nearest suffix on each side, in suffix order, that has a smaller position.
"""

from __future__ import annotations

import numpy as np

from logweir.llm.arrays import run_start_mask, sliding_uint64, stable_argsort

# Three ranks must fit into one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1

_INITIAL_PREFIX_LENGTH = 6


class SuffixArray:
    """The suffixes of ``data`` at ``starts``, sorted by their first ``depth`` symbols and then by position.

    ``starts`` must be ascending, and each suffix must have at least ``depth`` symbols. Built by prefix tripling: each
    round ranks the prefixes and packs three ranks into the sort key of a longer prefix.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int):
        if len(data) > MAX_SYMBOLS:
            raise ValueError(f"a suffix array holds at most {MAX_SYMBOLS} symbols")
        self._depth = depth
        self._ranks_by_span = {1: data}
        span, keys, rank_bits = 1, data, len(data).bit_length()
        if data.itemsize == 1:
            span = min(_INITIAL_PREFIX_LENGTH, depth)
            keys = (sliding_uint64(data).copy().byteswap() >> (64 - 8 * span)).view(
                np.int64
            )
        while span < depth:
            order = stable_argsort(keys)
            ranks = self._ranks_by_span[span] = np.zeros(len(data) + depth, np.int64)
            ranks[order] = np.cumsum(run_start_mask(keys[order]))
            next_span = min(3 * span, depth)
            first, second, third = (
                ranks[offset : offset + len(data)]
                for offset in (0, (next_span - span) // 2, next_span - span)
            )
            span, keys = next_span, (first << rank_bits | second) << rank_bits | third
        self._ranks_by_span[depth] = keys
        self.positions = starts[stable_argsort(keys[starts])]

    def common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of suffix positions, capped at the depth."""
        lengths = np.zeros(len(left), np.int64)
        for span, ranks in reversed(self._ranks_by_span.items()):
            active = np.flatnonzero(lengths + span <= self._depth)
            while len(active):
                offsets = lengths[active]
                active = active[
                    ranks[left[active] + offsets] == ranks[right[active] + offsets]
                ]
                lengths[active] += span
                active = active[lengths[active] + span <= self._depth]
        return lengths

    def longest_previous_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and start position (-1 if none) of each suffix's longest earlier match, in suffix order."""
        positions = self.positions
        lengths = np.zeros_like(positions)
        sources = np.full_like(positions, -1)
        for candidates in (
            previous_smaller_values(positions),
            previous_smaller_values(positions[::-1])[::-1],
        ):
            active = np.flatnonzero((candidates >= 0) & (lengths < self._depth))
            lcp = self.common_prefixes(positions[active], candidates[active])
            is_longer = lcp > lengths[active]
            lengths[active[is_longer]], sources[active[is_longer]] = (
                lcp[is_longer],
                candidates[active[is_longer]],
            )
        return lengths, sources


def previous_smaller_values(values: np.ndarray) -> np.ndarray:
    """Return each element's nearest preceding smaller value, or -1 if there is none, using pointer jumping.

    ``values`` must be distinct and non-negative.
    """
    values = np.append(-1, values)
    pointers = np.arange(-1, len(values) - 1)
    active = np.flatnonzero(values[:-1] > values[1:]) + 1
    while len(active):
        pointers[active] = next_pointers = pointers[pointers[active]]
        active = active[values[next_pointers] > values[active]]
    return values[pointers[1:]]
