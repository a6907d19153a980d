"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Sets are grouped into size bands so that similar sets fall in the same or adjacent bands, and each set emits signatures
for its own band and the next. Within a band, the Hamming distance between similar sets is bounded. The element domain
is partitioned into enough *parts* that at least one contains at most one difference, and each part is split into three
*cells*. A signature hashes a set's elements in two cells of a part, so similar sets are guaranteed to share one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa

from logweir.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    list_element_indices,
    mix64,
    parent_indices,
)
from logweir.llm.frames import Columns

SIGNATURE_SCHEMA = "signature long, band int, spare int"

_CELLS = 3
_CELL_SUBSETS = tuple(combinations(range(_CELLS), _CELLS - 1))

# Use more parts than correctness requires, so that a set's empty and most frequent signatures can be pruned.
_SURPLUS_PERCENT = 40
_SURPLUS_PARTS = 8


@dataclass(frozen=True)
class PartEnum:
    """Generates signatures for matching sets of 64-bit hashes with a Jaccard similarity of at least ``percent``."""

    percent: int

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size in each band."""
        upper_bounds = [0]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(self.percent, 90))
        return np.array(upper_bounds[1:])

    def sign(
        self, sets: pa.Array, *passthrough: pa.Array, parts: int | None = None
    ) -> Columns:
        """Generate signatures for non-empty sets, returning the ``SIGNATURE_SCHEMA`` and ``passthrough`` columns.

        If ``parts`` is given, only the first ``parts`` parts are used. ``spare`` is the number of arbitrary signatures
        a set can drop in this band and still share one with every similar set. Empty signatures also match dissimilar
        sets, so they are omitted whenever that guarantee holds without them.
        """
        elements, offsets = flatten_lists(sets)
        sizes = np.diff(offsets)
        max_match_sizes = sizes * 100 // self.percent
        base_bands = np.searchsorted(self.band_tops, sizes)
        cross_band_sets = np.flatnonzero(max_match_sizes > self.band_tops[base_bands])
        set_indices = np.append(np.arange(len(sizes)), cross_band_sets)
        bands = np.append(base_bands, base_bands[cross_band_sets] + 1)
        upper_bounds = self.band_tops[bands]
        part_counts = (
            self._max_difference(2 * upper_bounds) * (100 + _SURPLUS_PERCENT) // 200
            + _SURPLUS_PARTS
        )
        part_offsets = lengths_to_offsets(part_counts)

        element_rows, element_indices = list_element_indices(offsets, set_indices)
        hashes = mix64(elements.to_numpy())[element_indices]
        cells = _CELLS * part_offsets[element_rows] + (
            (hashes >> 33).view(np.int64) * _CELLS * part_counts[element_rows] >> 31
        )
        cell_hashes = np.zeros(_CELLS * part_offsets[-1], np.uint64)
        occupied = np.zeros(_CELLS * part_offsets[-1], bool)
        np.add.at(cell_hashes, cells, hashes)
        occupied[cells] = True
        cell_hashes = cell_hashes.reshape(-1, _CELLS).T
        occupied = occupied.reshape(-1, _CELLS).T

        # Changing all non-empty signatures of a part takes one difference if one cell is occupied, or two if more are.
        min_miss_distance = np.add.reduceat(
            np.minimum(sum(occupied), 2), part_offsets[:-1]
        )
        max_distance = self._max_difference(
            sizes[set_indices] + np.minimum(max_match_sizes[set_indices], upper_bounds)
        )
        spare = min_miss_distance - max_distance - 1

        part_rows = parent_indices(part_offsets)
        part_indices = np.arange(len(part_rows)) - part_offsets[part_rows]
        part_mask = part_indices < (parts or len(part_indices))
        salts = (part_indices * len(self.band_tops) + bands[part_rows]) * len(
            _CELL_SUBSETS
        ) + 1
        rows, signatures = [], []
        for subset, (i, j) in enumerate(_CELL_SUBSETS):
            selected = np.flatnonzero(
                part_mask & (occupied[i] | occupied[j] | (spare < 0)[part_rows])
            )
            rows.append(part_rows[selected])
            signatures.append(
                mix64(cell_hashes[i][selected] + cell_hashes[j][selected])
                + mix64(salts[selected] + subset)
            )
        rows, signatures = np.concatenate(rows), np.concatenate(signatures).view(
            np.int64
        )
        return (
            signatures,
            bands[rows],
            spare[rows],
            *(column.take(set_indices[rows]) for column in passthrough),
        )

    def _max_difference(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets."""
        return summed_sizes * (100 - self.percent) // (100 + self.percent)
