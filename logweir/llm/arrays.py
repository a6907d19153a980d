"""Vectorised helpers for the work inside a task.

Lists of different lengths are held as one flat array and their *bounds*: list ``i`` is ``flat[bounds[i]:bounds[i+1]]``.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio. It is odd, so multiplying by it can be undone modulo any power of two.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of lists with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The number of the list that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def list_element_indices(
    bounds: np.ndarray, lists: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each element of the chosen ``lists``, its list's place among them and its own place in the flat array."""
    lengths = bounds[lists + 1] - bounds[lists]
    return np.repeat(np.arange(len(lists)), lengths), concat_ranges(
        bounds[lists], lengths
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first or differs from the one before it."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(first_of_run: np.ndarray) -> np.ndarray:
    """The bounds of the runs that begin where ``first_of_run`` is true."""
    return np.append(np.flatnonzero(first_of_run), len(first_of_run))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending. Sorting is many times faster here than the hashing of ``np.unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def distinct_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The different values of each list, ascending, and their bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_new = run_start_mask(values)
    is_new[bounds[bounds < len(values)]] = True
    kept = np.flatnonzero(is_new)
    return values[kept], np.searchsorted(kept, bounds)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable order of non-negative integers. Keys that leave room for their index sort fastest with it attached."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def sum_by_key(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each different key, and the sum of its values."""
    firsts = np.flatnonzero(run_start_mask(sorted_keys))
    return sorted_keys[firsts], np.add.reduceat(values, firsts)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements and the bounds of an Arrow array of lists, in which null counts as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_arrow_lists(elements: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow array of lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), elements)


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the bounds of an Arrow array of strings or binaries, in which null counts as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_arrow_binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow array of binaries over ``data``, without copying it."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit number that starts at each byte, with zeros beyond the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


class HashIndex:
    """A set of 64-bit hashes as one sorted array, with a directory of their leading bits that spares most searches."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.size = len(sorted_hashes)
        self._hashes = np.append(sorted_hashes, np.uint64(2**64 - 1))
        bits = max(self.size.bit_length() + 2, 16)
        self._shift = 64 - bits
        self._directory = np.zeros((1 << bits) + 1, np.int32)
        np.add.at(
            self._directory[1:],
            (sorted_hashes >> self._shift).view(np.int64),
            np.int32(1),
        )
        np.cumsum(self._directory, dtype=np.int32, out=self._directory)

    def __reduce__(self) -> tuple:
        """Only the hashes are pickled. The directory is larger, and every executor keeps a broadcast on its disk."""
        return HashIndex, (self._hashes[:-1],)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash in the sorted array, or -1."""
        places = self._directory.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        further = np.flatnonzero(self._hashes.take(places) < hashes)
        places[further] = np.searchsorted(self._hashes, hashes[further])
        return np.where(
            (self._hashes.take(places) == hashes) & (places < self.size), places, -1
        )
