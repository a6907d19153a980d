"""Language model vocabulary containing every word in a corpus that meets a minimum count in its language.

Words are split on whitespace. The most frequent words (the head) are held in memory. The rest (the tail) stay in a
table on shared storage, so the vocabulary can grow with the corpus while the broadcast size stays bounded.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_set,
    desc,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
    zeroifnull,
)

from logweir.llm.arrays import HashIndex, lengths_to_offsets, sum_by_key
from logweir.llm.blocks import BLOCK_SCHEMA, TEXT_BYTES_PER_SET, KeySpace, reduce_shards
from logweir.llm.frames import (
    DOCUMENT_KEY,
    Columns,
    add_columns,
    left_join_by_key,
    keyed,
    map_slices,
    text,
)
from logweir.llm.tails import TailLookup, in_head
from logweir.llm.words import SPLIT_ON_WHITESPACE, Words
from logweir.scratch import Materializer, materialize_as_table, working_tables

# A word's key is its hash, with the language id stored in these low bits.
_LANGUAGE_MASK = 0xFFF
_TYPICAL_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class Vocabulary:
    """Maps words to token ids, ordered as: head, per-language rare-word tokens, per-language boundary tokens, tail.

    ``languages`` lists the 4,095 languages with the most text. Their ids start at 1; null and all others share id 0.
    The per-token arrays exclude the tail, whose rows hold a word's ``key``, ``count`` and ``token``. ``tail_count`` is
    the total occurrences of tail words, and ``tail_bounds`` gives each language's token id range, which may have gaps.
    """

    languages: pa.Array
    words: HashIndex
    token_languages: np.ndarray
    token_counts: np.ndarray
    words_per_token: np.ndarray
    tail: TailLookup
    tail_bounds: np.ndarray
    tail_count: int

    @property
    def size(self) -> int:
        """The exclusive upper bound on token ids."""
        return int(self.tail_bounds[-1])

    @property
    def first_boundary(self) -> int:
        """The text boundary token for language 0. The other languages' boundary tokens follow it."""
        return self.words.size + len(self.languages) + 1

    def without_counts(self) -> Vocabulary:
        """Return a smaller copy without the count arrays, for tasks that only encode words as tokens."""
        return replace(
            self,
            token_counts=self.token_counts[:0],
            words_per_token=self.words_per_token[:0],
        )

    def is_boundary(self, tokens: np.ndarray) -> np.ndarray:
        """Return whether each token is a text boundary token."""
        return (tokens >= self.first_boundary) & (tokens < self.tail_bounds[0])

    def languages_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the language id of each token."""
        language_ids = self.token_languages.take(tokens, mode="clip")
        in_tail = tokens >= self.tail_bounds[0]
        language_ids[in_tail] = (
            np.searchsorted(self.tail_bounds, tokens[in_tail], "right") - 1
        )
        return language_ids

    def tokens(
        self, words: Words, language_ids: np.ndarray, tail_words: pa.Array | None = None
    ) -> np.ndarray:
        """Return the token id of each word, given each text's language id and ``tail_words``.

        If ``tail_words`` is omitted, tail words map to the rare-word token.
        """
        word_languages = np.repeat(language_ids, words.counts)
        keys = _word_keys(words, word_languages)
        head_indices = self.words.find(keys)
        tokens = np.where(
            head_indices >= 0, head_indices, self.words.size + word_languages
        )
        if tail_words is not None:
            tail_keys, tail_tokens = tail_words.flatten().to_numpy().reshape(-1, 2).T
            tail_keys, first_indices = np.unique(
                tail_keys.astype(np.uint64), return_index=True
            )
            missing = np.flatnonzero(head_indices < 0)
            tail_indices = HashIndex(tail_keys).find(keys[missing])
            tokens[missing[tail_indices >= 0]] = tail_tokens[
                first_indices[tail_indices[tail_indices >= 0]]
            ]
        return tokens

    def tail_candidates(self, words: Words, language_ids: np.ndarray) -> pa.Array:
        """Return, for each text, the key of every word occurrence that may be in the tail."""
        keys = _word_keys(words, np.repeat(language_ids, words.counts))
        return self.tail.candidates(keys, self.words.find(keys) < 0, words.bounds)

    def with_tail_words(self, docs: DataFrame, materialize: Materializer) -> DataFrame:
        """Return the document key, ``text``, ``lang``, ``lang_hash`` and ``tail_words`` (flattened key-token pairs)."""
        lang = col("lang").cast("string")
        texts = keyed(docs, lang.alias("lang"), xxhash64(lang).alias("lang_hash"))
        if not self.tail.size:
            # Avoid a literal: Spark would constant-fold it into a generator's input and then prune the wrong columns.
            return texts.withColumn("tail_words", array_repeat("lang_hash", 0))
        vocabulary_bc = docs.sparkSession.sparkContext.broadcast(self)
        join_keys = [*DOCUMENT_KEY, "lang_hash"]

        def find_candidates(batch: pa.Array, language_names: pa.Array) -> Columns:
            language_ids = encode_languages(
                language_names, vocabulary_bc.value.languages
            )
            return [
                vocabulary_bc.value.tail_candidates(
                    Words(batch, SPLIT_ON_WHITESPACE), language_ids
                )
            ]

        lookups = add_columns(
            texts, find_candidates, "candidates array<long>", "text", "lang"
        ).select(*join_keys, "candidates")
        matches = self.tail.gather(
            lookups, flatten(collect_set(array("key", "token"))).alias("tail_words")
        )
        return left_join_by_key(
            texts, materialize(matches), {name: col(name) for name in join_keys}
        )


def encode_languages(names: pa.Array, languages: pa.Array) -> np.ndarray:
    """Map ``names`` to language ids: the 1-based position in ``languages``, or 0 if absent."""
    return pc.index_in(names, languages).fill_null(-1).to_numpy().astype(np.int64) + 1


def build_vocabulary(
    docs: DataFrame, language: Column, head_capacity: int, min_count: int
) -> Vocabulary:
    """Build a vocabulary of words occurring at least ``min_count`` times, with up to ``head_capacity`` in the head."""
    texts = docs.select(text().alias("text"), language.cast("string").alias("lang"))
    with working_tables(docs.sparkSession) as materialize:
        sizes = materialize(
            texts.groupBy("lang").agg(
                F.sum(zeroifnull(octet_length("text")) + 3).alias("bytes")
            )
        )
        top_languages = (
            sizes.dropna()
            .orderBy(desc("bytes"), "lang")
            .limit(_LANGUAGE_MASK)
            .toArrow()
        )
        total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
        languages = top_languages["lang"].combine_chunks()
        key_space = KeySpace(64, total_bytes // _TYPICAL_BYTES_PER_WORD // 2)

        def count_words(batch: pa.Array, language_names: pa.Array) -> Columns:
            words = Words(batch, SPLIT_ON_WHITESPACE)
            keys = _word_keys(
                words,
                np.repeat(encode_languages(language_names, languages), words.counts),
            )
            return key_space.blocks(*np.unique(keys, return_counts=True))

        def merge_rare_words(keys: np.ndarray, counts: np.ndarray) -> Columns:
            keys, counts = sum_by_key(keys.view(np.int64), counts)
            rare = counts < min_count
            rare_words, rare_counts = (
                np.bincount(keys[rare] & _LANGUAGE_MASK, weights)
                for weights in (None, counts[rare])
            )
            rare_word_languages = np.flatnonzero(rare_words)
            frequent = np.flatnonzero(~rare)
            return (
                np.append(keys[frequent], rare_word_languages),
                np.append(
                    counts[frequent], rare_counts[rare_word_languages].astype(np.int64)
                ),
                np.append(np.zeros_like(frequent), rare_words[rare_word_languages]),
            )

        blocks = map_slices(texts, count_words, BLOCK_SCHEMA, TEXT_BYTES_PER_SET)
        entries = materialize(
            reduce_shards(
                blocks, merge_rare_words, "key long, count long, rare_words long"
            )
        )
        words = entries.filter("rare_words = 0")
        rare_totals = entries.filter("rare_words > 0")
        is_head = in_head(words, head_capacity)
        head = (
            words.filter(is_head)
            .union(rare_totals.groupBy("key").agg(F.sum("count"), F.sum("rare_words")))
            .toArrow()
        )
        index, *token_arrays = _build_head(
            len(languages) + 1, *(column.to_numpy() for column in head.columns)
        )
        tail = _assign_tail_ids(
            words.filter(~is_head), len(languages) + 1, len(token_arrays[0])
        )
    return Vocabulary(languages, index, *token_arrays, *tail)


def _word_keys(words: Words, language_ids: np.ndarray) -> np.ndarray:
    return (words.hashes.view(np.int64) & ~_LANGUAGE_MASK | language_ids).view(
        np.uint64
    )


def _build_head(
    language_count: int, keys: np.ndarray, counts: np.ndarray, rare_words: np.ndarray
) -> tuple[HashIndex, np.ndarray, np.ndarray, np.ndarray]:
    is_rare = rare_words > 0
    language_ids = np.arange(language_count)
    frequent = np.flatnonzero(~is_rare)[np.argsort(keys[~is_rare].view(np.uint64))]
    token_languages = np.concatenate(
        [keys[frequent] & _LANGUAGE_MASK, language_ids, language_ids]
    )
    token_counts = np.zeros_like(token_languages)
    words_per_token = np.ones_like(token_languages)
    token_counts[: len(frequent)] = counts[frequent]
    token_counts[len(frequent) + keys[is_rare]] = counts[is_rare]
    words_per_token[len(frequent) + keys[is_rare]] = rare_words[is_rare]
    return (
        HashIndex(keys[frequent].view(np.uint64)),
        token_languages.astype(np.int16),
        token_counts,
        words_per_token,
    )


def _assign_tail_ids(
    words: DataFrame, language_count: int, first_token: int
) -> tuple[TailLookup, np.ndarray, int]:
    """Assign ids interleaved across hash buckets, so that no single task has to sort all of a language's words."""
    num_buckets = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    language = col("key").bitwiseAND(_LANGUAGE_MASK).cast("int")
    bucket = pmod(xxhash64("key"), lit(num_buckets))
    position = (
        row_number()
        .over(Window.partitionBy(language, bucket).orderBy("key"))
        .cast("long")
        - 1
    )
    numbered = materialize_as_table(
        words.select("key", "count", (position * num_buckets + bucket).alias("number"))
    )
    range_sizes = np.zeros(language_count, np.int64)
    total = 0
    for language_id, max_number, count in (
        numbered.groupBy(language).agg(F.max("number"), F.sum("count")).collect()
    ):
        range_sizes[language_id], total = max_number + 1, total + count
    offsets = first_token + lengths_to_offsets(range_sizes)
    token = get(lit(offsets), language) + col("number")
    return (
        TailLookup(numbered.select("key", "count", token.alias("token"))),
        offsets,
        total,
    )
