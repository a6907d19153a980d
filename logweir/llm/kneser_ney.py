"""Per-language trigram models with modified Kneser-Ney smoothing (Chen and Goodman, 1998), trained on Spark.

Discounts and continuation counts are computed from every trigram in the corpus. The model keeps each n-gram that occurs
at least ``min_count`` times, regardless of corpus size. The probability mass of pruned n-grams goes to the lower order,
so each distribution still sums to 1.

A word's log-probability is the sum of the ``gain`` of each n-gram ending at that word and the ``backoff`` of each one
ending just before it. A text's log-probability is therefore a plain sum over its n-grams: frequent n-grams (the head)
are looked up in a broadcast variable, and the rest (the tail) are added by a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from logweir.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    parent_indices,
    stable_argsort,
    sum_by_key,
)
from logweir.llm.blocks import BLOCK_SCHEMA, TEXT_BYTES_PER_SET, KeySpace, reduce_shards
from logweir.llm.frames import Columns, add_columns, map_slices
from logweir.llm.tails import TailLookup, in_head, stable_sum
from logweir.llm.vocabulary import Vocabulary, build_vocabulary, encode_languages
from logweir.llm.words import SPLIT_ON_WHITESPACE, Words
from logweir.operators.columns import union_all
from logweir.scratch import Materializer, materialize_as_table, working_tables

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_STATISTICS_FIELDS = (
    "statistic",
    "language",
    "context",
    "ending",
    "count",
    "continuations",
    "total",
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in _STATISTICS_FIELDS)
_SUMMARY_SCHEMA = f"{BLOCK_SCHEMA}, {_STATISTICS_SCHEMA}"
_COUNT_FIELDS = ("count", "continuations", "total")
_KEY_LIMIT = 2**63 - 1

Pairs = tuple[np.ndarray, np.ndarray]


class _Statistic(IntEnum):
    """Row types in the statistics table. A spectrum is a language's n-gram count-of-counts, for counts up to 4.

    An n-gram's ``context`` omits its last token and its ``ending`` omits its first; a unigram is its own ending. Its
    ``total`` is the sum of ``continuations`` over all n-grams that have it as their context.
    """

    WORD = 1
    BIGRAM = 2
    TRIGRAM = 3
    BIGRAM_SPECTRUM = 4
    TRIGRAM_SPECTRUM = 5


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram weights (gain plus backoff), held in memory for n-grams in ``head`` and stored in ``tail`` for the rest.

    Words in the vocabulary's head are in neither: ``word_weights`` holds their weights by token, with a trailing zero.
    ``asks_per_word`` is an approximate upper bound on tail lookups per word for text similar to the training corpus.
    """

    vocabulary: Vocabulary
    word_weights: np.ndarray
    head: HashIndex
    weights: np.ndarray
    tail: TailLookup
    asks_per_word: float

    def look_up(
        self, words: Words, languages: np.ndarray, tail_words: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the head's contribution to each text's log-probability, and the keys to look up in the tail.

        The end-of-text token is scored too. A language's rare words share their token's probability equally. The model
        only contains a trigram if it contains both of its bigrams, so other trigrams skip the head and tail lookups.
        """
        vocab_size = self.vocabulary.size
        first, second, token, offsets = _trigrams(
            self.vocabulary, words, languages, tail_words
        )
        keys = np.empty((len(token), 3), np.uint64)
        tail_mask = np.zeros((len(token), 3), bool)
        weights = self.word_weights.take(token, mode="clip")

        def add_ngram_weights(
            order: int,
            positions: slice | np.ndarray,
            contexts: np.ndarray,
            endings: np.ndarray,
        ) -> np.ndarray:
            """Add head weights and flag tail lookups at ``positions``. Return a mask of n-grams the model may contain."""
            keys[positions, order - 1] = hashes = _hash_ngrams(order, contexts, endings)
            head_indices = self.head.find(hashes)
            in_tail = np.zeros(len(hashes), bool)
            missing = np.flatnonzero(head_indices < 0)
            in_tail[missing] = self.tail.may_hold(hashes[missing])
            weights[positions] += self.weights.take(head_indices)
            tail_mask[positions, order - 1] = in_tail
            return in_tail | (head_indices >= 0)

        positions = np.flatnonzero(token >= self.vocabulary.words.size)
        add_ngram_weights(1, positions, np.zeros_like(positions), token[positions])
        bigram_mask = add_ngram_weights(2, slice(None), second, token)
        positions = np.flatnonzero(bigram_mask[:-1] & bigram_mask[1:]) + 1
        add_ngram_weights(
            3,
            positions,
            first[positions] * vocab_size + second[positions],
            second[positions] * vocab_size + token[positions],
        )
        head_log_probs = np.bincount(
            parent_indices(offsets), weights, len(languages)
        ).astype(float)
        return head_log_probs, self.tail.candidates(
            keys.ravel(), tail_mask.ravel(), 3 * offsets
        )


def train_kneser_ney(
    docs: DataFrame, capacity: int = 2_000_000, min_count: int = 5, passes: int = 2
) -> KneserNeyModel:
    """Train a model for each ``lang`` on all rows of ``docs``. Each text with at least one word is one sequence.

    At most ``capacity`` words and ``capacity`` n-grams are broadcast; this limit does not affect the probabilities.
    Trigrams are counted in ``passes`` scans of the corpus, each covering a disjoint subset. More passes use less disk
    and produce the same model.
    """
    vocabulary = build_vocabulary(docs, col("lang"), capacity, min_count)
    with working_tables(docs.sparkSession) as store:
        statistics = _count_ngrams(docs, vocabulary, min_count, passes, store)
        ngrams = materialize_as_table(_estimate(vocabulary, statistics, store))
    is_head_word = (col("order") == 1) & (col("ending") < vocabulary.words.size)
    tokens, weights = _collect_weights(ngrams.filter(is_head_word), "ending")
    word_weights = np.zeros(vocabulary.words.size + 1)
    word_weights[tokens] = weights

    other_ngrams = ngrams.filter(~is_head_word)
    is_frequent = in_head(other_ngrams, capacity)
    keys, weights = _collect_weights(other_ngrams.filter(is_frequent), "key")
    sort_order = np.argsort(keys.view(np.uint64))
    head = HashIndex(keys[sort_order].view(np.uint64))
    tail = TailLookup(other_ngrams.filter(~is_frequent))
    lookups_per_word = (
        _estimate_lookups_per_word(
            ngrams, is_head_word | is_frequent, tail.false_positive_rate
        )
        if tail.size
        else 0.0
    )
    return KneserNeyModel(
        vocabulary,
        word_weights,
        head,
        np.append(weights[sort_order], 0.0),
        tail,
        lookups_per_word,
    )


def _collect_weights(ngrams: DataFrame, key_column: str) -> list[np.ndarray]:
    return [
        column.to_numpy()
        for column in ngrams.select(key_column, "weight").toArrow().columns
    ]


def _estimate_lookups_per_word(
    ngrams: DataFrame, is_frequent: Column, false_positive_rate: float
) -> float:
    """Estimate how many of the three n-grams ending at a word need a tail lookup, including false positives."""
    conditions = col("order") == 1, is_frequent, ~is_frequent
    word_count, head_count, tail_count = ngrams.agg(
        *(F.sum(when(condition, col("count")).otherwise(0)) for condition in conditions)
    ).first()
    return (
        tail_count + false_positive_rate * (3 * word_count - head_count - tail_count)
    ) / max(word_count, 1)


def _count_ngrams(
    docs: DataFrame,
    vocabulary: Vocabulary,
    min_count: int,
    passes: int,
    keep: Materializer,
) -> DataFrame:
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        vocabulary.without_counts()
    )
    counter = _NgramCounter(vocabulary, vocabulary_broadcast, min_count, passes)
    statistics = []
    texts = vocabulary.with_tail_words(docs, keep).select("text", "lang", "tail_words")
    for pass_index in range(passes):
        with working_tables(docs.sparkSession) as store:
            trigram_blocks = map_slices(
                texts,
                partial(counter.trigram_blocks, pass_index),
                BLOCK_SCHEMA,
                TEXT_BYTES_PER_SET,
            )
            bigram_blocks, trigram_stats = _split_summary(
                store(
                    reduce_shards(
                        trigram_blocks, counter.trigram_summary, _SUMMARY_SCHEMA
                    )
                )
            )
            word_blocks, bigram_stats = _split_summary(
                store(
                    reduce_shards(
                        bigram_blocks, counter.bigram_summary, _SUMMARY_SCHEMA
                    )
                )
            )
            word_stats = reduce_shards(
                word_blocks, counter.word_statistics, _STATISTICS_SCHEMA
            )
            statistics.append(
                keep(union_all([word_stats, bigram_stats, trigram_stats]))
            )
    vocabulary_broadcast.destroy()
    return union_all(statistics)


def _build_summary(blocks: Columns, statistics: Columns) -> Columns:
    """Combine a shard's blocks for the next lower order with its statistics, null-padding the shorter columns."""
    columns = [pa.array(column) for column in (*blocks, *statistics)]
    num_rows = max(map(len, columns))
    return [
        pa.concat_arrays([column, pa.nulls(num_rows - len(column), column.type)])
        for column in columns
    ]


def _split_summary(summary: DataFrame) -> tuple[DataFrame, DataFrame]:
    return summary.dropna(subset="shard").drop(*_STATISTICS_FIELDS), summary.dropna(
        subset="statistic"
    ).select(*_STATISTICS_FIELDS)


def _trigrams(
    vocabulary: Vocabulary, words: Words, languages: np.ndarray, tail_words: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the two context token arrays, the target tokens (including end-of-text) and the per-text offsets."""
    has_words = words.counts > 0
    boundary_tokens = vocabulary.first_boundary + languages[has_words]
    token = np.insert(
        vocabulary.tokens(words, languages, tail_words),
        words.bounds[1:][has_words],
        boundary_tokens,
    )
    offsets = lengths_to_offsets(words.counts + has_words)
    text_starts = offsets[:-1][has_words]
    second = np.roll(token, 1)
    second[text_starts] = boundary_tokens
    first = np.roll(second, 1)
    first[text_starts] = boundary_tokens
    return first, second, token, offsets


def _hash_ngrams(order: int, contexts: np.ndarray, endings: np.ndarray) -> np.ndarray:
    return mix64(
        mix64(contexts.astype(np.uint64) + order * GOLDEN_GAMMA % 2**64)
        + endings.astype(np.uint64)
    )


class _NgramCounter:
    """Executor-side n-gram counting steps. Each n-gram is packed into one integer, with its tokens as digits.

    If three tokens would overflow the integer, the first is split into a page number and an offset within the page. The
    offset goes into the key, and the page number is stored as the lowest digit of the count. Trigrams with the same last
    two tokens are counted in the same pass, so a pass leaves only its statistics on disk.

    The first word of a text is preceded only by the boundary token. It is counted as a bigram and not as a trigram,
    using its raw count instead of a continuation count.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        vocabulary_broadcast: Broadcast[Vocabulary],
        min_count: int,
        passes: int,
    ):
        self._vocabulary = vocabulary_broadcast
        self._size = vocabulary.size
        self._min_count, self._passes = min_count, passes
        if (self._size + 1) * max(
            self._size, int(vocabulary.token_counts.max())
        ) >= 2**63:
            raise ValueError(
                "the corpus is too large for its bigrams to be counted in 64 bits"
            )
        self._page_size = min(_KEY_LIMIT // self._size**2, self._size)
        self._pages = -(-self._size // self._page_size)
        tokens_per_pass = (
            int(vocabulary.token_counts.sum()) + vocabulary.tail_count
        ) // passes
        self._trigrams = KeySpace(
            (self._page_size * self._size**2).bit_length(), tokens_per_pass
        )
        self._bigrams = KeySpace((self._size**2).bit_length(), tokens_per_pass // 2)
        self._tallies = KeySpace((4 * self._size).bit_length(), tokens_per_pass // 2)

    def trigram_blocks(
        self, pass_index: int, texts: pa.Array, names: pa.Array, tail_words: pa.Array
    ) -> Columns:
        vocabulary = self._vocabulary.value
        languages = encode_languages(names, vocabulary.languages)
        first, second, token, _ = _trigrams(
            vocabulary, Words(texts, SPLIT_ON_WHITESPACE), languages, tail_words
        )
        endings = second * self._size + token
        pass_positions = np.flatnonzero(mix64(endings) % self._passes == pass_index)
        pages = first[pass_positions] // self._page_size
        keys = self._trigrams.spread(
            (first[pass_positions] - pages * self._page_size) * self._size**2
            + endings[pass_positions]
        )
        if self._pages > 1:
            pages = pages[np.argsort(keys)]
        return self._trigrams.blocks(*self._merged(np.sort(keys), self._pages + pages))

    def trigram_summary(self, keys: np.ndarray, values: np.ndarray) -> Columns:
        merged = self._merged(keys, values)
        return _build_summary(
            self._bigram_blocks(*merged), self._trigram_statistics(*merged)
        )

    def _merged(self, keys: np.ndarray, values: np.ndarray) -> Pairs:
        if self._pages == 1:
            return sum_by_key(keys, values)
        counts, pages = np.divmod(values, self._pages)
        trigram_ids = np.cumsum(run_start_mask(keys)) * self._pages + pages
        sort_order = np.argsort(trigram_ids, kind="stable")
        run_starts = np.flatnonzero(run_start_mask(trigram_ids[sort_order]))
        sums = np.add.reduceat(counts[sort_order], run_starts)
        return keys[run_starts], sums * self._pages + pages[sort_order[run_starts]]

    def _bigram_blocks(self, keys: np.ndarray, values: np.ndarray) -> Columns:
        """Aggregate distinct trigrams by their last two tokens.

        A bigram has at most ``size`` distinct predecessors, so its raw and continuation counts are packed into one sum.
        """
        endings = self._bigrams.spread(self._trigrams.unspread(keys) % self._size**2)
        sort_order = stable_argsort(endings)
        repeat_counts = values[sort_order] // self._pages - 1
        return self._bigrams.blocks(
            *sum_by_key(endings[sort_order], repeat_counts * (self._size + 1) + 1)
        )

    def _trigram_statistics(self, keys: np.ndarray, values: np.ndarray) -> Columns:
        vocabulary = self._vocabulary.value
        trigrams = self._trigrams.unspread(keys)
        has_full_context = ~vocabulary.is_boundary(trigrams // self._size % self._size)
        trigrams, (counts, pages) = trigrams[has_full_context], np.divmod(
            values[has_full_context], self._pages
        )
        languages = vocabulary.languages_of(trigrams % self._size)
        meets_min_count = counts >= self._min_count
        trigram_stats = _rows(
            _Statistic.TRIGRAM,
            language=languages[meets_min_count],
            context=pages[meets_min_count] * self._page_size * self._size
            + trigrams[meets_min_count] // self._size,
            ending=trigrams[meets_min_count] % self._size**2,
            count=counts[meets_min_count],
            continuations=counts[meets_min_count],
        )
        return list(
            np.hstack(
                [
                    trigram_stats,
                    _count_of_counts(_Statistic.TRIGRAM_SPECTRUM, languages, counts),
                ]
            )
        )

    def bigram_summary(self, keys: np.ndarray, packed_counts: np.ndarray) -> Columns:
        vocabulary, (keys, packed_counts) = self._vocabulary.value, sum_by_key(
            keys, packed_counts
        )
        context, token = np.divmod(self._bigrams.unspread(keys), self._size)
        counts, predecessor_counts = np.divmod(packed_counts, self._size + 1)
        counts += predecessor_counts
        continuations = np.where(
            vocabulary.is_boundary(context), counts, predecessor_counts
        )
        languages = vocabulary.languages_of(token)
        meets_min_count = counts >= self._min_count
        bigram_stats = _rows(
            _Statistic.BIGRAM,
            language=languages[meets_min_count],
            context=context[meets_min_count],
            ending=token[meets_min_count],
            count=counts[meets_min_count],
            continuations=continuations[meets_min_count],
            total=counts[meets_min_count],
        )
        statistics = np.hstack(
            [
                bigram_stats,
                _count_of_counts(_Statistic.BIGRAM_SPECTRUM, languages, continuations),
            ]
        )
        # ``spread`` maps multiples of 4 to multiples of 4, leaving the low two bits for an index into ``_COUNT_FIELDS``.
        ending_keys = self._tallies.spread(4 * token)
        context_keys = self._tallies.spread(4 * context)
        slots = np.concatenate([ending_keys, ending_keys + 1, context_keys + 2])
        slot_counts = _sort_and_sum_by_key(
            slots, np.concatenate([counts, np.ones_like(counts), continuations])
        )
        return _build_summary(self._tallies.blocks(*slot_counts), list(statistics))

    def word_statistics(self, slots: np.ndarray, counts: np.ndarray) -> Columns:
        slots, counts = sum_by_key(slots, counts)
        tokens, token_indices = np.unique(
            self._tallies.unspread(slots - slots % 4) // 4, return_inverse=True
        )
        columns = np.zeros((len(_COUNT_FIELDS), len(tokens)), np.int64)
        columns[slots % 4, token_indices] = counts
        languages = self._vocabulary.value.languages_of(tokens)
        return list(
            _rows(
                _Statistic.WORD,
                language=languages,
                ending=tokens,
                **dict(zip(_COUNT_FIELDS, columns)),
            )
        )


def _sort_and_sum_by_key(keys: np.ndarray, weights: np.ndarray) -> Pairs:
    sort_order = stable_argsort(keys)
    return sum_by_key(keys[sort_order], weights[sort_order])


def _count_of_counts(
    statistic: _Statistic, languages: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    histogram = np.bincount((4 * languages + counts - 1)[counts <= 4])
    bins = np.flatnonzero(histogram)
    return _rows(
        statistic, language=bins // 4, continuations=bins % 4 + 1, count=histogram[bins]
    )


def _rows(statistic: _Statistic, **fields: np.ndarray) -> np.ndarray:
    """Build the columns of ``_STATISTICS_SCHEMA``, filling unspecified fields with zeros."""
    columns = np.zeros((len(_STATISTICS_FIELDS), len(fields["language"])), np.int64)
    for name, values in {"statistic": statistic, **fields}.items():
        columns[_STATISTICS_FIELDS.index(name)] = values
    return columns


def _estimate_discounts(count_of_counts: DataFrame, language_count: int) -> np.ndarray:
    """Return one row per language with its discounts for counts of 0, 1, 2 and 3+."""
    histogram = np.zeros((language_count, 4))
    for language, count, num_ngrams in (
        count_of_counts.groupBy("language", "continuations").sum("count").collect()
    ):
        histogram[language, count - 1] = num_ngrams
    clamped = np.maximum(histogram, 1)
    counts = np.arange(1, 4)
    base_discount = clamped[:, :1] / (clamped[:, :1] + 2 * clamped[:, 1:2])
    estimates = counts - (counts + 1) * base_discount * clamped[:, 1:] / clamped[:, :-1]
    is_valid = (histogram > 0).all(axis=1) & (estimates > 0).all(axis=1)
    return np.where(
        is_valid[:, None], np.pad(estimates, ((0, 0), (1, 0))), _FALLBACK_DISCOUNTS
    )


def _estimate(
    vocabulary: Vocabulary, statistics: DataFrame, store: Materializer
) -> DataFrame:
    """Estimate the model's weights, returning one row per n-gram."""

    def filter_statistics(statistic: _Statistic) -> DataFrame:
        return statistics.filter(col("statistic") == statistic.value)

    def apply_discounts(ngrams: DataFrame, count_of_counts: DataFrame) -> DataFrame:
        discounts = lit(
            _estimate_discounts(count_of_counts, len(vocabulary.languages) + 1).ravel()
        )
        index = 4 * col("language") + least("continuations", lit(3))
        return ngrams.withColumn(
            "discounted", col("continuations") - get(discounts, index.cast("int"))
        )

    def add_backoff_mass(ngrams: DataFrame, higher_order: DataFrame) -> DataFrame:
        discounted_totals = higher_order.groupBy(col("context").alias("gram")).agg(
            stable_sum(col("discounted")).alias("taken")
        )
        keyed_ngrams = ngrams.withColumn(
            "gram", col("context") * vocabulary.size + col("ending")
        )
        backoff_mass = 1 - zeroifnull(try_divide("taken", "total"))
        return store(
            keyed_ngrams.join(discounted_totals, "gram", "left")
            .withColumn("left_over", backoff_mass)
            .drop("taken")
        )

    word_stats = store(
        _compute_word_statistics(vocabulary, filter_statistics(_Statistic.WORD))
    )
    word_stats = apply_discounts(
        word_stats,
        word_stats.filter(col("continuations").between(1, 4)).withColumn(
            "count", lit(1)
        ),
    )
    bigram_stats = apply_discounts(
        filter_statistics(_Statistic.BIGRAM),
        filter_statistics(_Statistic.BIGRAM_SPECTRUM),
    )
    trigram_stats = apply_discounts(
        filter_statistics(_Statistic.TRIGRAM),
        filter_statistics(_Statistic.TRIGRAM_SPECTRUM),
    )
    unigrams = add_backoff_mass(_estimate_unigrams(word_stats), bigram_stats)
    bigrams = add_backoff_mass(
        _interpolate_probabilities(bigram_stats, unigrams), trigram_stats
    )
    trigrams = _interpolate_probabilities(trigram_stats, bigrams).withColumn(
        "left_over", lit(1.0)
    )
    return union_all(
        _compute_weights(order, ngrams)
        for order, ngrams in enumerate((unigrams, bigrams, trigrams), 1)
    )


def _compute_word_statistics(vocabulary: Vocabulary, parts: DataFrame) -> DataFrame:
    """Aggregate to one row per token, with the number of ``words`` sharing it. Includes unseen special tokens."""
    tokens = np.arange(vocabulary.words.size, len(vocabulary.token_counts))
    columns = [
        tokens,
        vocabulary.languages_of(tokens),
        vocabulary.words_per_token[tokens],
    ]
    special_tokens = parts.sparkSession.createDataFrame(
        pa.table(columns, names=["ending", "language", "words"])
    )
    combined = parts.unionByName(special_tokens, allowMissingColumns=True)
    sums = (zeroifnull(F.sum(name)).alias(name) for name in _COUNT_FIELDS)
    return combined.groupBy("language", "ending").agg(
        *sums, coalesce(F.max("words"), lit(1)).alias("words")
    )


def _estimate_unigrams(word_stats: DataFrame) -> DataFrame:
    total_continuations = greatest(F.sum("continuations"), lit(1))
    probability_floor = (
        1 - stable_sum(col("discounted")) / total_continuations
    ) / F.count("*")
    # Safe to broadcast: a vocabulary has at most 4,096 languages.
    language_stats = broadcast(
        word_stats.groupBy("language").agg(
            total_continuations.alias("whole"), probability_floor.alias("floor")
        )
    )
    probability = col("discounted") / col("whole") + col("floor")
    estimates = probability.alias("probability"), log(probability / col("words")).alias(
        "gain"
    )
    context = lit(0).cast("long").alias("context")
    return word_stats.join(language_stats, "language").select(
        context, "ending", "count", "total", *estimates
    )


def _interpolate_probabilities(ngrams: DataFrame, lower_order: DataFrame) -> DataFrame:
    """Compute each n-gram's interpolated ``probability`` and ``gain``, its log ratio to the backoff probability."""
    contexts = lower_order.select("gram", "total", "left_over").toDF(
        "context", "context_total", "left_over"
    )
    endings = lower_order.select("gram", "probability").toDF("ending", "lower")
    backoff_probability = col("left_over") * col("lower")
    probability = col("discounted") / col("context_total") + backoff_probability
    estimates = probability.alias("probability"), log(
        probability / backoff_probability
    ).alias("gain")
    joined = ngrams.join(contexts, "context").join(endings, "ending")
    return joined.select("context", "ending", "count", "total", *estimates)


def _compute_weights(order: int, ngrams: DataFrame) -> DataFrame:
    def compute_keys(parts: pa.Array) -> Columns:
        return [
            _hash_ngrams(order, *parts.flatten().to_numpy().reshape(-1, 2).T).view(
                np.int64
            )
        ]

    backoff = log("left_over")
    weights = backoff.alias("backoff"), (col("gain") + backoff).alias("weight")
    hashed = add_columns(ngrams, compute_keys, "key long", array("context", "ending"))
    return hashed.select(
        "key", lit(order).alias("order"), "context", "ending", "count", *weights
    )
