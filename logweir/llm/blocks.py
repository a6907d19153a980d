"""Compact block encoding for shuffling billions of integer (key, value) pairs at a few bytes each.

With one row per pair, each pair would be larger than the word it represents. Instead, a task sorts its pairs and emits
one row (a block) per shard (a key range), storing the delta-encoded keys and the values as varints. To avoid shard
skew, keys must be uniformly distributed, like hashes, and each task must pre-aggregate its duplicate keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from logweir.llm.arrays import (
    GOLDEN_GAMMA,
    to_arrow_binary,
    lengths_to_offsets,
    run_start_mask,
    flat_bytes,
    run_offsets,
    stable_argsort,
)
from logweir.llm.frames import Columns, map_groups, map_partitions, map_slices

BLOCK_SCHEMA = "gaps binary, amounts binary, least_amount long, shard long"

# Bytes of text a task encodes into one set of blocks. Larger values merge more duplicates but use more memory.
TEXT_BYTES_PER_SET = 4 << 20

_PAIRS_PER_SHARD = 1 << 19
_BYTES_PER_RUN = 2 << 20
_VARINT_LIMITS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)

PairFunction = Callable[[np.ndarray, np.ndarray], Columns]


@dataclass(frozen=True)
class KeySpace:
    """A space of ``bits``-bit keys, range-partitioned into enough shards to hold ``pairs`` pairs."""

    bits: int
    pairs: int

    def blocks(self, sorted_keys: np.ndarray, values: np.ndarray) -> Columns:
        """Encode the pairs as ``BLOCK_SCHEMA`` rows, one per non-empty shard."""
        shard_width = (2**self.bits - 1) // (self.pairs // _PAIRS_PER_SHARD + 2) + 1
        shards = sorted_keys // shard_width
        offsets = run_offsets(run_start_mask(shards))
        starts = offsets[:-1]
        deltas = np.diff(sorted_keys, prepend=np.uint64(0))
        deltas[starts] = sorted_keys[starts]
        min_value = values.min() if len(values) else 0
        return (
            _encode_varints(deltas, offsets),
            _encode_varints(values - min_value, offsets),
            np.full(len(starts), min_value),
            shards[starts],
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Map integers below ``2**bits`` to uniformly distributed keys with an invertible multiplicative hash."""
        return values.astype(np.uint64) * GOLDEN_GAMMA & (2**self.bits - 1)

    def unspread(self, keys: np.ndarray) -> np.ndarray:
        """Invert :meth:`spread` to recover the original integers."""
        return (keys * pow(GOLDEN_GAMMA, -1, 2**64) & (2**self.bits - 1)).view(np.int64)


def reduce_shards(blocks: DataFrame, func: PairFunction, schema: str) -> DataFrame:
    """Group blocks by shard and apply ``func`` to each shard's keys and values, sorted by key."""

    def reduce_shard(shard: pa.Table) -> Columns:
        keys, values = _decode_pairs(
            *(column.combine_chunks() for column in shard.columns[:3])
        )
        order = stable_argsort(keys - keys.min())
        return func(keys[order], values[order])

    return map_groups(blocks, "shard", reduce_shard, schema)


def map_blocks(blocks: DataFrame, func: PairFunction, schema: str) -> DataFrame:
    """Decode blocks in small batches and apply ``func`` to each batch's keys and values."""
    return map_slices(
        blocks.drop("shard"),
        lambda *columns: func(*_decode_pairs(*columns)),
        schema,
        2 << 20,
    )


def join_shards(
    lookup: DataFrame, probe: DataFrame, func: PairFunction, schema: str
) -> DataFrame:
    """Inner join ``probe`` to ``lookup`` by key and call ``func(probe_values, lookup_values)`` on each batch.

    Both inputs are blocks from the same key space, and ``lookup`` must have unique keys. A task holds one ``lookup``
    shard in memory while streaming ``probe``, so hot keys need no extra memory.
    """

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for _, shard_batches in groupby(
            _iter_shard_batches(batches), lambda batch: batch["shard"][0].as_py()
        ):
            lookup_keys = np.empty(0, np.uint64)
            lookup_values = np.empty(0, np.int64)
            for batch in shard_batches:
                keys, values = _decode_pairs(*batch.columns[:3])
                if not batch["asks"][0].as_py():
                    lookup_keys = np.append(lookup_keys, keys)
                    order = np.argsort(lookup_keys)
                    lookup_keys = lookup_keys[order]
                    lookup_values = np.append(lookup_values, values)[order]
                elif len(lookup_keys):
                    indices = np.searchsorted(lookup_keys[:-1], keys)
                    is_match = lookup_keys[indices] == keys
                    yield func(values[is_match], lookup_values[indices[is_match]])

    combined = lookup.withColumn("asks", lit(False)).union(
        probe.withColumn("asks", lit(True))
    )
    return map_partitions(
        combined.repartition("shard").sortWithinPartitions("shard", "asks"),
        join_partition,
        schema,
    )


def _iter_shard_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small batches of blocks, each from a single shard and a single side of the join."""
    for batch in batches:
        shards, sides = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("shard", "asks")
        )
        chunk_ids = flat_bytes(batch["gaps"])[1][:-1] // _BYTES_PER_RUN
        offsets = run_offsets(
            run_start_mask(shards) | run_start_mask(sides) | run_start_mask(chunk_ids)
        )
        yield from (batch[start:end] for start, end in pairwise(offsets))


def _decode_pairs(
    encoded_keys: pa.Array, encoded_values: pa.Array, min_values: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    deltas, offsets = _decode_varints(encoded_keys)
    prefix_sums = np.cumsum(deltas)
    lengths = np.diff(offsets)
    starts = offsets[:-1]
    keys = prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], lengths)
    return keys, _decode_varints(encoded_values)[0].view(np.int64) + np.repeat(
        min_values.to_numpy(), lengths
    )


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integers as varints: seven bits per byte, least significant first. The high bit marks the last byte."""
    remaining = values.astype(np.uint64)
    widths = np.ones(len(remaining), np.uint8)
    for limit in _VARINT_LIMITS[_VARINT_LIMITS <= remaining.max(initial=0)]:
        widths += remaining >= limit
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) & 0x7F
        pending = np.flatnonzero(remaining > 0x7F)
        remaining = remaining[pending] >> 7
        positions = positions[pending] + 1
    data[byte_offsets[1:] - 1] |= 0x80
    return to_arrow_binary(data, byte_offsets[offsets])


def _decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flat_bytes(encoded)
    last_byte_indices = np.flatnonzero(data > 0x7F)
    widths = np.diff(last_byte_indices, prepend=-1)
    values = (data[last_byte_indices] & 0x7F).astype(np.uint64)
    for i in range(1, widths.max(initial=1)):
        pending = np.flatnonzero(widths > i)
        values[pending] = values[pending] << 7 | data[last_byte_indices[pending] - i]
    return values, np.searchsorted(last_byte_indices, byte_offsets)
