"""Quality filtering of documents that are too short, too repetitive, or outside their language's perplexity band.

High perplexity indicates text that is atypical for its language, such as junk or mislabelled documents. Low perplexity
indicates text the model has memorised, such as templates and heavily duplicated content.
"""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    get,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    percentile,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from logweir.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    lengths_to_offsets,
    run_start_mask,
    distinct,
)
from logweir.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    add_columns,
    select_with_document_key,
    left_join_by_key,
    text,
)
from logweir.llm.kneser_ney import KneserNeyModel
from logweir.llm.vocabulary import encode_languages
from logweir.llm.words import SPLIT_ON_WHITESPACE, Words, texts_as_bytes
from logweir.operators.columns import union_all
from logweir.scratch import Materializer, materialize_as_table, working_tables

_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Round log-perplexities to this precision before computing quartiles, to bound the distinct values per language.
_DECIMALS = 2

# Each pending lookup in the model's tail uses up to 30 bytes of disk. Documents are scored in enough batches that each
# needs at most this many lookups per word of the full corpus, subject to a minimum batch size.
_LOOKUPS_PER_WORD = 0.1
_LEAST_PART_BYTES = 64 << 20

# monotonically_increasing_id() stores the row index in these low bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def evaluate_quality(
    docs: DataFrame,
    model: KneserNeyModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    lower_iqr_factor: float = 4.0,
    upper_iqr_factor: float = 2.0,
) -> DataFrame:
    """Add quality metrics, ``perplexity``, its bounds, and the ``base_failed`` and ``kept`` flags to ``docs``.

    Words are split on whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated trigram). ``base_failed`` is true if a document has fewer than
    ``min_words`` words, or if more than ``max_repeat_percent`` percent of them are repeats.

    The remaining documents define a band per ``lang``: ``min_perplexity`` is ``lower_iqr_factor`` interquartile ranges
    (IQRs) below Q1 and ``max_perplexity`` is ``upper_iqr_factor`` IQRs above Q3, on a log scale. Unlike fixed
    percentiles, this avoids rejecting documents from a clean corpus. The lower margin is wider because even a few
    duplicates reduce the perplexity of good text.

    ``kept`` is true if a document passes the base checks and lies within the bounds, inclusive. A null ``lang`` is
    treated as a separate language. Null or blank texts have metrics of 0 and a null perplexity, and are rejected.
    """
    lang = col("lang").cast("string")
    base_failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, vocabulary=model.vocabulary.without_counts())
    )
    scores = union_all(
        [
            _scores(batch, model, broadcast_model)
            for batch in _split_documents(docs, model)
        ]
    ).withColumn("base_failed", base_failed)
    broadcast_model.destroy()

    # Safe to broadcast: a model has at most 4,096 languages.
    bands = broadcast(
        _compute_perplexity_bands(
            scores.filter(~col("base_failed")), lower_iqr_factor, upper_iqr_factor
        )
    )
    with_bands = scores.join(bands, "language", "left")
    in_band = col("perplexity").between(col("min_perplexity"), col("max_perplexity"))
    results = with_bands.drop("language").withColumn(
        "kept", ~col("base_failed") & coalesce(in_band, lit(False))
    )
    return left_join_by_key(
        docs, results, {**select_with_document_key(), "lang_hash": xxhash64(lang)}
    )


def _split_documents(docs: DataFrame, model: KneserNeyModel) -> list[DataFrame]:
    """Split ``docs`` into disjoint batches, keeping rows with the same document key together."""
    n_batches = math.ceil(model.asks_per_word / _LOOKUPS_PER_WORD)
    if n_batches > 1:
        n_batches = min(
            n_batches,
            (docs.agg(F.sum(octet_length(text()))).first()[0] or 0)
            // _LEAST_PART_BYTES,
        )
    if n_batches <= 1:
        return [docs]
    batch_id = pmod(xxhash64(*select_with_document_key().values()), lit(n_batches))
    return [docs.filter(batch_id == i) for i in range(n_batches)]


def _scores(
    docs: DataFrame, model: KneserNeyModel, broadcast_model: Broadcast[KneserNeyModel]
) -> DataFrame:
    """Score ``docs`` and materialize one row per distinct document. Only the result remains on disk."""
    input_cols = "text", "lang", "tail_words"
    schema = (
        f"{_METRICS_SCHEMA}, language long, from_head double, candidates array<long>"
    )
    with working_tables(docs.sparkSession) as materialize:
        texts = model.vocabulary.with_tail_words(docs, materialize)
        metrics = add_columns(
            texts, partial(_compute_metrics, broadcast_model), schema, *input_cols
        ).drop(*input_cols)
        log_probability = col("from_head")
        if model.tail.size:
            indexed = _with_row_index(metrics, "asker", materialize)
            metrics = indexed.join(model.tail.sums(indexed, "weight"), "asker", "left")
            log_probability += zeroifnull("sum")
        perplexity = when(
            col("n_words") > 0, exp(-log_probability / (col("n_words") + 1))
        )
        scored = metrics.withColumn("perplexity", perplexity).drop(
            "candidates", "from_head", "asker", "sum"
        )
        return materialize_as_table(scored.dropDuplicates([*DOCUMENT_KEY, "lang_hash"]))


def _with_row_index(
    df: DataFrame, index_col: str, materialize: Materializer
) -> DataFrame:
    """Materialize ``df`` and add a consecutive, zero-based row index."""
    materialized = materialize(df.withColumn(index_col, monotonically_increasing_id()))
    partition_id = shiftright(index_col, _ROW_INDEX_BITS)
    partition_ids, sizes = (
        column.to_numpy()
        for column in materialized.groupBy(partition_id).count().toArrow().columns
    )
    offsets = lit(lengths_to_offsets(np.bincount(partition_ids, sizes)))
    return materialized.withColumn(
        index_col,
        get(offsets, partition_id.cast("int")) + col(index_col) % 2**_ROW_INDEX_BITS,
    )


def _compute_perplexity_bands(
    scores: DataFrame, lower_iqr_factor: float, upper_iqr_factor: float
) -> DataFrame:
    histogram = scores.groupBy(
        "language", F.round(log("perplexity"), _DECIMALS).alias("level")
    ).count()
    quartiles = histogram.groupBy("language").agg(
        percentile("level", [0.25, 0.75], col("count")).alias("at")
    )
    q1, q3 = col("at")[0], col("at")[1]
    iqr, rounding_margin = q3 - q1, 10.0**-_DECIMALS
    return quartiles.select(
        "language",
        exp(q1 - lower_iqr_factor * iqr - rounding_margin).alias("min_perplexity"),
        exp(q3 + upper_iqr_factor * iqr + rounding_margin).alias("max_perplexity"),
    )


def _compute_metrics(
    model: Broadcast[KneserNeyModel],
    texts: pa.Array,
    names: pa.Array,
    tail_words: pa.Array,
) -> Columns:
    words = Words(texts, SPLIT_ON_WHITESPACE)
    text_bytes = texts_as_bytes(texts)
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    languages = encode_languages(names, model.value.vocabulary.languages)
    return (
        words.counts,
        words.per_text(words.ends - words.starts)
        - np.diff(np.searchsorted(continuation_bytes, words.text_starts)),
        [len(data) - len(data.translate(None, _SYMBOLS)) for data in text_bytes],
        [_count_duplicate_lines(data) for data in text_bytes],
        _count_repeated_words(words),
        languages,
        *model.value.look_up(words, languages, tail_words),
    )


def _count_duplicate_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    trigram_starts, hashes = words.windows(3)
    hashes += words.owners[trigram_starts].view(np.uint64) * GOLDEN_GAMMA
    sorted_hashes = np.sort(hashes)
    repeat_starts = trigram_starts[
        HashIndex(distinct(sorted_hashes[~run_start_mask(sorted_hashes)])).find(hashes)
        >= 0
    ]
    repeated_word_indices = distinct(
        np.concatenate([repeat_starts, repeat_starts + 1, repeat_starts + 2])
    )
    return np.diff(np.searchsorted(repeated_word_indices, words.bounds))
