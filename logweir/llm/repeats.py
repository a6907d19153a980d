"""Exact substring deduplication of a corpus using partitioned suffix arrays.

A *window* is the ``min_length`` bytes starting at a given position in a text. A single suffix array over all windows
would be many times the size of the corpus, so windows are partitioned such that equal windows stay together:

1. A window's *anchor* is its minimizer, a position that depends only on the window's bytes. Consecutive windows with
   the same anchor form a *piece*. The bytes they all contain, from the anchor onward, are the piece's *core*.
2. Equal windows have equal cores, so pieces with a unique core are dropped. Up to this point only hashes are shuffled.
3. Identical pieces are deduplicated to their first occurrence, regardless of the number of copies. Each slice of text
   shuffles only its first two occurrences, since the rest can be marked as duplicates locally.
4. The pieces of each core are added to a suffix array in corpus order. A window duplicates an earlier one if its
   longest previous factor covers the whole window.
5. If a core has too many distinct pieces, they are split into narrower pieces with longer cores and reprocessed from
   step 2. This terminates because a single-window piece is its own core.

Repeated word sequences are found the same way, using word hashes instead of bytes as the *symbols*.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from logweir.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    distinct,
    sliding_uint64,
    flat_bytes,
    flatten_lists,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from logweir.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    left_join_by_key,
    keyed,
    map_partitions,
    map_slices,
)
from logweir.llm.spans import SPANS_TYPE, remove_spans
from logweir.llm.suffix_arrays import MAX_SYMBOLS, SuffixArray
from logweir.llm.words import SPLIT_ON_WHITESPACE, Words
from logweir.scratch import Materializer, materialize_as_table, working_tables

MAX_MIN_LENGTH = 100_000

# The anchor is chosen from this many leading positions of a window, which also caps the number of windows per piece.
_MAX_PIECE_WIDTH = 256
_NARROWING_FACTOR = 16
_SYMBOLS_PER_SUFFIX_ARRAY = 50_000
_POSITION_BITS = 16

# ``anchor`` is relative to the piece's ``start``, and ``core`` is a hash.
_PIECE_SCHEMA = (
    "doc long, text_hash long, start int, windows int, anchor int, core long"
)
_MATCH_SCHEMA = "doc long, text_hash long, start int, windows int, is_later boolean"


class _Tokenizer(NamedTuple):
    """Converts texts to symbols. ``split`` returns the symbols, ``size`` bytes each, and the per-text offsets."""

    split: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    size: int


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, SPLIT_ON_WHITESPACE)
    return words.hashes, words.bounds


_BYTE_TOKENIZER = _Tokenizer(flat_bytes, 1)
_WORD_TOKENIZER = _Tokenizer(_hash_words, 8)


def find_repeats(
    docs: DataFrame,
    min_length: int = 400,
    keep_first: bool = True,
    pieces_per_core: int = 256,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``repeat_spans`` to ``docs``: the maximal byte ranges covered by repeated substrings of ``min_length`` bytes.

    Texts are treated as UTF-8. A substring is repeated if it also starts at any other position in any document.
    Occurrences may overlap but never cross document boundaries. With ``keep_first``, the first occurrence by ``doc_id``
    and position is excluded. Null or too-short texts have no spans. Rows with the same ``doc_id`` and ``text`` count as
    one document, not as repeats of each other. Pieces are considered identical if two 64-bit hashes match.

    If ``min_words`` is set, also add ``word_spans``: the equivalent for repeated sequences of that many words,
    regardless of byte length or whitespace. Its positions are word offsets, and words are compared by 64-bit hash.

    ``pieces_per_core`` limits the work per task and does not affect the result.
    """
    if not 1 <= min_length <= MAX_MIN_LENGTH:
        raise ValueError(f"min_length must be from 1 to {MAX_MIN_LENGTH}")
    if min_words is not None and not 1 <= min_words <= MAX_MIN_LENGTH:
        raise ValueError(f"min_words must be from 1 to {MAX_MIN_LENGTH}")
    find_spans = partial(_find_repeated_spans, docs, keep_first, pieces_per_core)
    spans = find_spans(_BYTE_TOKENIZER, min_length).withColumnRenamed(
        "spans", "repeat_spans"
    )
    if min_words is not None:
        word_spans = find_spans(_WORD_TOKENIZER, min_words).withColumnRenamed(
            "spans", "word_spans"
        )
        spans = spans.join(word_spans, list(DOCUMENT_KEY), "full")
    non_null_spans = {
        name: coalesce(name, array().cast(SPANS_TYPE))
        for name in spans.drop(*DOCUMENT_KEY).columns
    }
    return left_join_by_key(docs, spans).withColumns(non_null_spans)


def remove_repeats(
    docs: DataFrame, min_length: int = 400, keep_first: bool = True
) -> DataFrame:
    """Return the rows of :func:`find_repeats` with the repeated spans removed from ``text``."""
    return remove_spans(find_repeats(docs, min_length, keep_first), "repeat_spans")


def _find_repeated_spans(
    docs: DataFrame,
    keep_first: bool,
    pieces_per_core: int,
    symbols: _Tokenizer,
    min_length: int,
) -> DataFrame:
    """Return the key and ``spans``, as symbol offsets, of each document that has repeated spans."""
    texts = (
        keyed(docs)
        .select("text", *DOCUMENT_KEY)
        .filter(octet_length("text") >= min_length)
    )
    width = min(math.ceil(2 * min_length / 3), _MAX_PIECE_WIDTH)
    is_skewed = col("variants") > min(
        pieces_per_core, MAX_SYMBOLS // 2 // (min_length + width)
    )

    with working_tables(docs.sparkSession) as store:
        split_texts = partial(_split_into_pieces, symbols, min_length, width)
        pieces = store(
            map_slices(
                texts, split_texts, f"{_PIECE_SCHEMA}, content long, settled boolean"
            )
        )
        local_matches = pieces.filter("settled").select(
            *DOCUMENT_KEY, "start", "windows", lit(True).alias("is_later")
        )
        deduped, copy_matches = _merge_copies(
            pieces.filter("NOT settled").drop("settled"), store
        )
        deduped, match_dfs, unskewed_dfs = (
            store(_with_bytes(deduped, texts, symbols, min_length)),
            [local_matches, copy_matches],
            [],
        )
        while width > 1 and not deduped.filter(is_skewed).isEmpty():
            unskewed_dfs.append(deduped.filter(~is_skewed))
            width = math.ceil(width / _NARROWING_FACTOR)
            deduped, copy_matches = _merge_copies(
                _narrow_pieces(deduped.filter(is_skewed), symbols, min_length, width),
                store,
            )
            deduped = store(deduped)
            match_dfs.append(copy_matches)
        all_pieces = reduce(DataFrame.unionByName, unskewed_dfs, deduped).select(
            "core", *DOCUMENT_KEY, "start", "bytes"
        )
        sorted_pieces = all_pieces.repartition("core").sortWithinPartitions(
            "core", *DOCUMENT_KEY, "start"
        )
        suffix_matches = map_partitions(
            sorted_pieces,
            partial(_find_suffix_matches, symbols, min_length),
            _MATCH_SCHEMA,
        )
        matches = reduce(DataFrame.unionByName, match_dfs, suffix_matches).filter(
            col("is_later") | lit(not keep_first)
        )
        return materialize_as_table(_merge_spans(matches, min_length))


def _compute_anchor_offsets(
    data: np.ndarray, width: int, core_length: int
) -> np.ndarray:
    """Return each position's offset to the minimum hash in the next ``width`` positions. Ties go to the nearest.

    Only the leading bytes of a core are hashed. A 16-bit hash and the position within the block are packed into one
    integer, whose sliding minimum is computed in a logarithmic number of passes.
    """
    prefixes = sliding_uint64(np.pad(data, (0, width)).view(np.uint8))[:: data.itemsize]
    multiplier = (GOLDEN_GAMMA << 8 * max(8 - core_length * data.itemsize, 0)) % 2**64
    offsets = np.empty(len(data), np.uint8)
    step = 2**_POSITION_BITS - width
    positions = np.arange(2**_POSITION_BITS, dtype=np.uint32)
    for start in range(0, len(data), step):
        count = min(step, len(data) - start)
        hashes = (
            prefixes[start : start + count + width - 1] * multiplier >> 48
        ).astype(np.uint32)
        minima = hashes << _POSITION_BITS | positions[: len(hashes)]
        covered_width = 1
        while covered_width < width:
            shift = min(covered_width, width - covered_width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered_width = covered_width + shift
        offsets[start : start + count] = minima - positions[:count]
    return offsets


def _split_into_pieces(
    symbols: _Tokenizer,
    min_length: int,
    width: int,
    texts: pa.Array,
    docs: pa.Array,
    text_hashes: pa.Array,
) -> Columns:
    data, text_offsets = symbols.split(texts)
    core_length = min_length - width + 1
    after_last_window = np.maximum(text_offsets[1:] - min_length + 1, text_offsets[:-1])
    anchor_offsets = _compute_anchor_offsets(data, width, core_length)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (anchor_offsets[1:] != anchor_offsets[:-1] - 1) | (
        anchor_offsets[:-1] == 0
    )
    is_boundary[text_offsets] = is_boundary[after_last_window] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
    is_valid = boundaries[:-1] < after_last_window[text_indices]
    starts = boundaries[:-1][is_valid]
    window_counts = np.diff(boundaries)[is_valid]
    text_indices = text_indices[is_valid]
    anchors = starts + anchor_offsets[starts]
    raw = data.tobytes()

    def hash_ranges(range_starts: np.ndarray, range_ends: np.ndarray) -> np.ndarray:
        byte_ranges = zip(
            (range_starts * symbols.size).tolist(), (range_ends * symbols.size).tolist()
        )
        digests = [xxhash.xxh3_64_digest(raw[start:end]) for start, end in byte_ranges]
        return np.frombuffer(b"".join(digests), np.int64)

    location_keys = (
        docs.to_numpy()[text_indices],
        text_hashes.to_numpy()[text_indices],
        starts - text_offsets[text_indices],
    )
    hash_keys = hash_ranges(anchors, anchors + core_length), hash_ranges(
        starts, starts + window_counts + min_length - 1
    )
    keep_indices, ranks = _rank_duplicates(hash_keys, location_keys)
    return (
        *(
            column[keep_indices]
            for column in (*location_keys, window_counts, anchors - starts, *hash_keys)
        ),
        ranks > 1,
    )


def _rank_duplicates(
    hash_keys: Sequence[np.ndarray], location_keys: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece indices, excluding those from duplicate rows, and each piece's number of earlier copies."""
    order = np.lexsort((*hash_keys, *location_keys)[::-1])
    is_first, is_new_location = (
        np.any([run_start_mask(key[order]) for key in keys], axis=0)
        for keys in (hash_keys, location_keys)
    )
    keep_indices = order[is_first | is_new_location]
    offsets = run_offsets(is_first[is_first | is_new_location])
    ranks = np.arange(len(keep_indices)) - offsets[parent_indices(offsets)]
    text_order = np.argsort(keep_indices)
    return keep_indices[text_order], ranks[text_order]


def _merge_copies(
    pieces: DataFrame, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate the pieces whose core occurs more than once.

    Return the first occurrence of each piece with its core's ``variants`` count, and match rows for duplicated pieces.
    """
    repeated_cores = pieces.groupBy("core").count().filter("count > 1").select("core")
    candidates = store(
        pieces.join(store(repeated_cores).hint("shuffle_hash"), "core", "left_semi")
    )
    location = struct(*DOCUMENT_KEY, "start")
    details = struct(
        location.alias("place"),
        *candidates.drop(*DOCUMENT_KEY, "start", "core", "content").columns,
    )
    deduped = candidates.groupBy("core", "content").agg(
        F.min(details).alias("first"), F.max(location).alias("last")
    )
    deduped = store(
        deduped.select(
            "core",
            "content",
            "first.*",
            (col("first.place") != col("last")).alias("copied"),
        )
    )

    duplicates = candidates.join(
        deduped.filter("copied").select("core", "content", "place"), ["core", "content"]
    )
    matches = duplicates.select(
        *DOCUMENT_KEY, "start", "windows", (location != col("place")).alias("is_later")
    )
    variant_counts = store(deduped.groupBy("core").agg(F.count("*").alias("variants")))
    return (
        deduped.join(variant_counts, "core")
        .select("place.*", "*")
        .drop("place", "content", "copied"),
        matches,
    )


def _with_bytes(
    pieces: DataFrame, texts: DataFrame, symbols: _Tokenizer, min_length: int
) -> DataFrame:
    def extract_bytes(text_batch: pa.Array, piece_lists: pa.Array) -> Columns:
        (flat_pieces, list_offsets), (data, text_offsets) = flatten_lists(
            piece_lists
        ), symbols.split(text_batch)
        starts = (
            text_offsets[parent_indices(list_offsets)]
            + flat_pieces.field("start").to_numpy()
        )
        ends = starts + flat_pieces.field("windows").to_numpy() + (min_length - 1)
        return *flat_pieces.flatten(), [
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    piece = struct(*DOCUMENT_KEY, "start", "windows", "anchor", "core", "variants")
    by_document = pieces.groupBy(*DOCUMENT_KEY).agg(collect_list(piece).alias("pieces"))
    joined = texts.join(
        by_document.hint("shuffle_hash"), list(DOCUMENT_KEY)
    ).dropDuplicates(list(DOCUMENT_KEY))
    return map_slices(
        joined.select("text", sort_array("pieces")),
        extract_bytes,
        f"{_PIECE_SCHEMA}, variants long, bytes binary",
    )


def _narrow_pieces(
    pieces: DataFrame, symbols: _Tokenizer, min_length: int, width: int
) -> DataFrame:
    """Split pieces wherever the distance from a window to its anchor crosses a multiple of ``width``."""

    def slice_symbols(start: Column, length: Column) -> Column:
        return col("bytes").substr(start * symbols.size + 1, length * symbols.size)

    anchor = col("anchor")
    last_window = col("windows") - 1
    min_distance = anchor - last_window
    distance_buckets = sequence(min_distance - min_distance % width, anchor, lit(width))
    exploded = pieces.withColumn("nearest", explode(distance_buckets))
    core_start = anchor - col("nearest")
    first_window = greatest(core_start - (width - 1), lit(0))
    window_count = least(core_start, last_window) - first_window + 1
    piece_bytes = slice_symbols(first_window, window_count + (min_length - 1))
    return exploded.select(
        *DOCUMENT_KEY,
        (col("start") + first_window).alias("start"),
        window_count.alias("windows"),
        (anchor - first_window).alias("anchor"),
        xxhash64(
            "nearest", slice_symbols(core_start, lit(min_length - width + 1))
        ).alias("core"),
        xxhash64(piece_bytes).alias("content"),
        piece_bytes.alias("bytes"),
    )


def _find_suffix_matches(
    symbols: _Tokenizer, min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield match rows for runs of windows that have an earlier occurrence, and for those earlier occurrences."""
    for pieces in _rebatch_by_core(batches, _SYMBOLS_PER_SUFFIX_ARRAY * symbols.size):
        raw, byte_offsets = flat_bytes(pieces["bytes"])
        data = raw.view(f"u{symbols.size}")
        offsets = byte_offsets // symbols.size
        suffixes = SuffixArray(
            data,
            concat_ranges(offsets[:-1], np.diff(offsets) - min_length + 1),
            min_length,
        )
        lengths, sources = suffixes.longest_previous_factors()
        is_full_match = lengths == min_length
        for is_later, positions in (
            (True, suffixes.positions[is_full_match]),
            (False, sources[is_full_match]),
        ):
            positions = distinct(positions)
            piece_indices = np.searchsorted(offsets, positions, "right") - 1
            runs = run_offsets(
                run_start_mask(positions - np.arange(len(positions)))
                | run_start_mask(piece_indices)
            )
            piece_indices, run_starts = piece_indices[runs[:-1]], positions[runs[:-1]]
            starts = (
                pieces["start"].to_numpy()[piece_indices]
                + run_starts
                - offsets[piece_indices]
            )
            keys = (pieces[name].take(piece_indices) for name in DOCUMENT_KEY)
            yield *keys, starts, np.diff(runs), np.full(len(piece_indices), is_later)


def _rebatch_by_core(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup pieces sorted by core into small batches, never splitting a core across batches."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        core_starts = np.flatnonzero(run_start_mask(batch["core"].to_numpy()))
        boundaries = core_starts[
            run_start_mask(flat_bytes(batch["bytes"])[1][core_starts] // batch_bytes)
        ]
        yield from (batch[start:end] for start, end in pairwise(boundaries))
        remainder = [batch[boundaries[-1] :]]
    yield from remainder


def _merge_spans(matches: DataFrame, min_length: int) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into spans.

    With starts and ends sorted independently, there is a gap wherever an end precedes the next start.
    """
    start = col("start").cast("long")
    endpoints = matches.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(start)).alias("starts"),
        sort_array(collect_list(start + col("windows") + (min_length - 1))).alias(
            "ends"
        ),
    )
    span_starts = F.filter(
        "starts", lambda pos, i: coalesce(pos > get("ends", i - 1), lit(True))
    )
    span_ends = F.filter(
        "ends", lambda pos, i: coalesce(pos < get("starts", i + 1), lit(True))
    )
    return endpoints.select(
        *DOCUMENT_KEY,
        arrays_zip(span_starts, span_ends).cast(SPANS_TYPE).alias("spans"),
    )
