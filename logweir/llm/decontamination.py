"""Detect and remove benchmark contamination in training documents.

Texts are normalised by lower-casing A to Z and splitting on non-alphanumeric ASCII characters. Hashes of the benchmark
items' word windows (n-grams) are broadcast, each document's windows are looked up against them, and every hit is
verified word by word. The documents are never shuffled.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from logweir.llm.arrays import (
    HashIndex,
    to_arrow_lists,
    run_start_mask,
    distinct,
    flatten_lists,
    list_element_indices,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from logweir.llm.frames import Columns, add_columns, text
from logweir.llm.spans import SPANS_TYPE, remove_spans
from logweir.llm.words import LOWER_SPLIT_ON_PUNCTUATION, Words
from logweir.scratch import materialize

_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    index_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate ``docs`` with ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated``.

    Each ``benchmark`` item (``item_id``, ``text``) is split into sliding windows of ``window`` words. A shorter item
    forms one window, and an item without words forms none. A document word is a hit if it lies in a matching window.
    ``hit_spans`` holds the byte range of each run of hit words, and ``item_ids`` the distinct ids of the matched items,
    sorted as strings. Items with a null id produce hits but are not listed. A document is ``contaminated`` if it has
    hits and they make up at least ``min_percent`` of its words. A null or empty text has no words and is clean.

    The benchmark size is computed first. Each broadcast covers about ``index_bytes`` of it; a larger benchmark is
    partitioned and takes one pass over the documents per partition, with the same result.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), text().alias("text"))
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_partitions = math.ceil((total_bytes or 1) / index_bytes)

    result = docs.withColumns(
        {
            "hit_spans": array().cast(SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for partition in range(n_partitions):
        partition_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_partitions)) == partition
        ).toArrow()
        scan = partial(
            _scan_for_hits,
            docs.sparkSession.sparkContext.broadcast(
                BenchmarkIndex(partition_items, window)
            ),
        )
        result = add_columns(
            materialize(result) if partition else result,
            scan,
            _HITS_SCHEMA,
            text(),
            "hit_spans",
            "item_ids",
        )
    n_hit = col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove_hits: bool = True, **options: int
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`. With ``remove_hits``, remove hit spans from the rest."""
    clean_docs = find_contamination(docs, benchmark, **options).filter(
        ~col("contaminated")
    )
    return remove_spans(clean_docs, "hit_spans") if remove_hits else clean_docs


class _WindowSet:
    """An inverted index from distinct benchmark windows of one length to the items that contain them."""

    def __init__(self, items: Words, starts: np.ndarray, length: int):
        hashes = items.window_hashes(starts, length)
        order = np.argsort(hashes, kind="stable")
        hashes, starts = hashes[order], starts[order]
        is_first = run_start_mask(hashes)
        duplicates = np.flatnonzero(~is_first)
        is_first[duplicates] = ~_windows_equal(
            items, starts[duplicates], items, starts[duplicates - 1], length
        )

        self.length = length
        self._items = items
        self._firsts = starts[is_first]
        self._index = HashIndex(hashes[run_start_mask(hashes)])
        self._windows_by_hash = run_offsets(run_start_mask(hashes[is_first]))
        self._holders = items.owners[starts]
        self._holders_by_window = run_offsets(is_first)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starting word index of each verified match, and parallel arrays of matched text and item indices."""
        starts, hashes = words.windows(self.length)
        hash_indices = self._index.find(hashes)
        candidates = np.flatnonzero(hash_indices >= 0)
        candidate_indices, window_ids = list_element_indices(
            self._windows_by_hash, hash_indices[candidates]
        )
        starts = starts[candidates[candidate_indices]]
        is_match = _windows_equal(
            words, starts, self._items, self._firsts[window_ids], self.length
        )
        starts = starts[is_match]
        window_ids = window_ids[is_match]

        text_indices, window_ids = np.divmod(
            distinct(words.owners[starts] * len(self._firsts) + window_ids),
            len(self._firsts),
        )
        pair_indices, posting_indices = list_element_indices(
            self._holders_by_window, window_ids
        )
        return starts, text_indices[pair_indices], self._holders[posting_indices]


class BenchmarkIndex:
    """An index of the word windows in a set of benchmark items, grouped by window length."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), LOWER_SPLIT_ON_PUNCTUATION)
        lengths = np.minimum(words.counts, window)
        self.item_ids = items["item_id"].to_pylist()
        self.window_sets = []
        for length in distinct(lengths[lengths > 0]).tolist():
            item_mask = lengths == length
            starts = concat_ranges(
                words.bounds[:-1][item_mask], words.counts[item_mask] - length + 1
            )
            self.window_sets.append(_WindowSet(words, starts, length))


def _windows_equal(
    left: Words,
    left_starts: np.ndarray,
    right: Words,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for i in range(length if len(left_starts) else 0):
        is_equal &= pc.equal(
            left.spelled(left_starts + i), right.spelled(right_starts + i)
        ).to_numpy(zero_copy_only=False)
    return is_equal


def _scan_for_hits(
    index: Broadcast[BenchmarkIndex],
    texts: pa.Array,
    spans_so_far: pa.Array,
    ids_so_far: pa.Array,
) -> Columns:
    words = Words(texts, LOWER_SPLIT_ON_PUNCTUATION)
    hit_mask = _spans_to_word_mask(spans_so_far, words)
    item_ids = [set(ids) for ids in ids_so_far.to_pylist()]
    for window_set in index.value.window_sets:
        starts, text_indices, item_indices = window_set.search(words)
        for i in range(window_set.length):
            hit_mask[starts + i] = True
        for text_index, item_index in zip(text_indices.tolist(), item_indices.tolist()):
            item_ids[text_index].add(index.value.item_ids[item_index])
    hit_indices = np.flatnonzero(hit_mask)
    n_hit = np.diff(np.searchsorted(hit_indices, words.bounds))
    return (
        words.counts,
        n_hit,
        _word_mask_to_spans(hit_indices, words),
        [sorted(ids - {None}) for ids in item_ids],
    )


def _spans_to_word_mask(span_lists: pa.Array, words: Words) -> np.ndarray:
    spans, offsets = flatten_lists(span_lists)
    text_starts = words.text_starts[parent_indices(offsets)]
    starts, ends = (
        np.searchsorted(words.starts, text_starts + field.to_numpy())
        for field in spans.flatten()
    )
    in_span = np.zeros(len(words), bool)
    in_span[concat_ranges(starts, ends - starts)] = True
    return in_span


def _word_mask_to_spans(indices: np.ndarray, words: Words) -> pa.Array:
    offsets = run_offsets(
        run_start_mask(indices - np.arange(len(indices)))
        | run_start_mask(words.owners[indices])
    )
    first_words = indices[offsets[:-1]]
    last_words = indices[offsets[1:] - 1]
    text_starts = words.text_starts[words.owners[first_words]]
    spans = pa.StructArray.from_arrays(
        [words.starts[first_words] - text_starts, words.ends[last_words] - text_starts],
        ["start", "end"],
    )
    return to_arrow_lists(spans, np.searchsorted(first_words, words.bounds))
