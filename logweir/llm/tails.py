"""Lookup tables that grow with the corpus: the most frequent rows (head) are broadcast and the rest (tail) joined."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    col,
    count,
    explode,
    expr,
    shiftrightunsigned,
)

from logweir.llm.arrays import to_arrow_lists, flatten_lists, stable_argsort, sum_by_key
from logweir.llm.blocks import BLOCK_SCHEMA, KeySpace, join_shards, reduce_shards
from logweir.llm.frames import Columns, map_partitions, map_slices

# The Bloom filter has at most 2**22 64-bit cells. A key's high bits select the cell, and the three bit fields at these
# shifts select which bits to set.
_MAX_FILTER_BITS = 22
_BLOOM_HASH_SHIFTS = (12, 18, 24)

# Values are summed as integer multiples of this unit, so the result is independent of their order.
_FIXED_POINT_UNIT = 2.0**-32

# Both limits correspond to about half a million keys, which a task encodes as one set of blocks.
_KEY_BYTES_PER_SET = 4 << 20
_BATCHES_PER_SET = 50


def in_head(df: DataFrame, capacity: int) -> Column:
    """Return a predicate selecting at most ``capacity`` rows with the highest ``count``. Ties are never split."""
    histogram = (
        df.groupBy("count")
        .agg(count("*").alias("rows"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts, sizes = (column.to_numpy() for column in histogram.columns)
    return col("count") > int(counts[np.cumsum(sizes) > capacity].max(initial=-1))


def stable_sum(values: Column) -> Column:
    """Sum ``values`` to twelve decimal places, independently of row order."""
    return F.sum(values.cast("decimal(28, 12)")).cast("double")


class TailLookup:
    """A lookup over materialized ``rows`` with a unique hash as ``key``. Only a Bloom filter of the keys is broadcast.

    The filter prunes most absent keys before the join. It prunes fewer as it fills up, but has no false negatives.
    """

    def __init__(self, rows: DataFrame):
        self.rows, self.size = rows, rows.count()
        index_bits = min((self.size // 4 + 1).bit_length(), _MAX_FILTER_BITS)
        self._shift = 64 - index_bits
        self._cells = np.zeros(1 << index_bits, np.uint64)
        if self.size:
            bitmask = expr(
                " | ".join(
                    f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
                    for shift in _BLOOM_HASH_SHIFTS
                )
            )
            cell_masks = (
                rows.groupBy(shiftrightunsigned("key", self._shift))
                .agg(bit_or(bitmask))
                .toArrow()
            )
            self._cells[cell_masks[0].to_numpy()] = (
                cell_masks[1].to_numpy().view(np.uint64)
            )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "rows"}

    @property
    def false_positive_rate(self) -> float:
        """The expected fraction of absent keys that pass the Bloom filter."""
        return float(
            np.mean((np.bitwise_count(self._cells) / 64) ** len(_BLOOM_HASH_SHIFTS))
        )

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that pass the Bloom filter."""
        cells = self._cells.take((keys >> self._shift).view(np.int64))
        all_bits_set = np.ones_like(keys)
        for shift in _BLOOM_HASH_SHIFTS:
            all_bits_set &= cells >> (keys >> shift & 63)
        return all_bits_set > 0

    def candidates(
        self, keys: np.ndarray, is_missing: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Filter each list of ``keys`` to those that are missing from the head and pass the Bloom filter."""
        indices = np.flatnonzero(is_missing)
        indices = indices[self.may_hold(keys[indices])]
        return to_arrow_lists(
            keys[indices].view(np.int64), np.searchsorted(indices, offsets)
        )

    def gather(self, requests: DataFrame, aggregate: Column) -> DataFrame:
        """Look up the keys in ``candidates`` and compute ``aggregate``, grouped by the other ``requests`` columns."""
        group_keys = [name for name in requests.columns if name != "candidates"]
        keys = requests.select(*group_keys, explode("candidates").alias("key"))
        return keys.join(self.rows, "key").groupBy(*group_keys).agg(aggregate)

    def sums(self, requests: DataFrame, value_col: str) -> DataFrame:
        """Return the ``sum`` of ``value_col`` per ``asker`` ID over the rows matching its ``candidates``, if any.

        Unlike :meth:`gather`, this shuffles keys and values in blocks, at a few bytes each. IDs must be non-negative,
        and encode most compactly when consecutive from 0. ``requests`` is read twice.
        """
        key_count, max_asker = (
            value or 0
            for value in requests.agg(
                F.sum(array_size("candidates")), F.max("asker")
            ).first()
        )
        key_space = KeySpace(64, key_count + self.size)
        asker_space = KeySpace(max_asker.bit_length(), key_count)
        table_blocks = map_partitions(
            self.rows.select("key", value_col),
            partial(_value_blocks, key_space),
            BLOCK_SCHEMA,
        )
        candidate_lists = requests.select("candidates", "asker")
        request_blocks = map_slices(
            candidate_lists,
            partial(_lookup_request_blocks, key_space),
            BLOCK_SCHEMA,
            _KEY_BYTES_PER_SET,
        )
        response_blocks = join_shards(
            table_blocks,
            request_blocks,
            partial(_lookup_response_blocks, asker_space),
            BLOCK_SCHEMA,
        )
        return reduce_shards(
            response_blocks, partial(_sum_by_key, asker_space), "asker long, sum double"
        )


def _value_blocks(
    space: KeySpace, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    batches = iter(batches)
    while batch_group := list(islice(batches, _BATCHES_PER_SET)):
        keys, values = (
            column.to_numpy() for column in pa.concat_batches(batch_group).columns
        )
        yield _sorted_blocks(
            space,
            keys.view(np.uint64),
            np.rint(values / _FIXED_POINT_UNIT).astype(np.int64),
        )


def _lookup_request_blocks(
    space: KeySpace, candidates: pa.Array, askers: pa.Array
) -> Columns:
    keys, offsets = flatten_lists(candidates)
    return _sorted_blocks(
        space,
        keys.to_numpy().view(np.uint64),
        np.repeat(askers.to_numpy(), np.diff(offsets)),
    )


def _lookup_response_blocks(
    space: KeySpace, askers: np.ndarray, units: np.ndarray
) -> Columns:
    order = stable_argsort(askers)
    askers, units = sum_by_key(askers[order], units[order])
    return _sorted_blocks(space, space.spread(askers), units)


def _sum_by_key(space: KeySpace, keys: np.ndarray, units: np.ndarray) -> Columns:
    keys, units = sum_by_key(keys, units)
    return space.unspread(keys), units * _FIXED_POINT_UNIT


def _sorted_blocks(space: KeySpace, keys: np.ndarray, values: np.ndarray) -> Columns:
    order = np.argsort(keys)
    return space.blocks(keys[order], values[order])
