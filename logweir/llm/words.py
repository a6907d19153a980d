"""Tokenize a batch of UTF-8 texts into hashed words, without allocating a Python object per word."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa

from logweir.llm.arrays import (
    GOLDEN_GAMMA,
    to_arrow_binary,
    lengths_to_offsets,
    sliding_uint64,
    mix64,
    parent_indices,
    concat_ranges,
)

_SPACE = ord(" ")
_WHITESPACE = string.whitespace.encode()
_ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Tokenization modes, as translation tables that map each separator to a space. Lowercasing only affects A to Z.
SPLIT_ON_WHITESPACE = _build_translation_table(_WHITESPACE)
LOWER_SPLIT_ON_WHITESPACE = SPLIT_ON_WHITESPACE.lower()
LOWER_SPLIT_ON_PUNCTUATION = _build_translation_table(_ASCII_NON_ALPHANUMERIC).lower()


def texts_as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class Words:
    """The words of a batch, in order. Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds per-text offsets."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        raw = texts_as_bytes(texts)
        self.data = np.frombuffer(
            b" ".join([b"", *raw, b""]).translate(translation_table), np.uint8
        )
        self.text_starts = (
            lengths_to_offsets(np.fromiter(map(len, raw), np.int64, len(raw)) + 1) + 1
        )
        in_word = self.data != _SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._edges += 1
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return parent_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over the whole word in 8-byte chunks."""
        chunk_at = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        unused_bits = (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
        hashes = mix64(
            (chunk_at[self.starts] << unused_bits)
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        from_end = concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        chunk_hashes = mix64(
            chunk_at[np.repeat(self.ends[long_words], chunk_counts) - 8 * from_end]
            + mix64(from_end)
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]
        )
        return hashes

    def beginnings(self, length: int) -> np.ndarray:
        """Hash each word's prefix of ``length`` bytes (at most 7), or the whole word if it is shorter."""
        prefixes = sliding_uint64(self.data)[self.starts] << (64 - 8 * length)
        return np.where(
            self.ends - self.starts >= length, mix64(prefixes + length), self.hashes
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``length`` words that lies within a single text."""
        count = max(len(self) - length + 1, 0)
        hashes = self.hashes[:count].copy()
        for offset in range(1, length):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + count]
        start_indices = np.flatnonzero(self.owners[:count] == self.owners[length - 1 :])
        return start_indices, hashes[start_indices]

    def window_hashes(self, start_indices: np.ndarray, length: int) -> np.ndarray:
        """Return the same hashes as :meth:`windows`, but only for the n-grams at ``start_indices``."""
        hashes = self.hashes[start_indices]
        for offset in range(1, length):
            hashes = hashes * GOLDEN_GAMMA + self.hashes[start_indices + offset]
        return hashes

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``indices``."""
        words_and_gaps = to_arrow_binary(self.data, self._edges)
        return words_and_gaps.take(2 * indices)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer ``values`` for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])
