"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent n-grams of one to three characters by descending count, with ties broken by code
point. N-grams are extracted after lowercasing the text and collapsing each run of non-letters into a single space.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from logweir.llm.arrays import (
    HashIndex,
    run_start_mask,
    list_element_indices,
    mix64,
    run_offsets,
    stable_argsort,
    sum_by_key,
)
from logweir.llm.frames import Columns, add_columns, map_slices, text
from logweir.llm.words import texts_as_bytes
from logweir.scratch import working_tables

UNDETERMINED = "und"

# Far above the number of written languages. A column with higher cardinality cannot be a language column.
MAX_LANGUAGES = 10_000

_CODE_POINT_BITS = 21
_CHUNK_SIZE = 1 << 16
_TRAINING_SLICE_BYTES = 2 << 20


class LanguageProfiles:
    """Per-language profiles of at most ``size`` n-grams, built from (``lang``, ``gram``, ``rank``) entries."""

    def __init__(self, entries: pa.Table, size: int):
        self.size = size
        self.languages = sorted(entries["lang"].unique().to_pylist())
        hashes = mix64(entries["gram"].to_numpy())
        entries = entries.take(np.argsort(hashes))
        hashes = np.sort(hashes)
        self._grams = HashIndex(hashes[run_start_mask(hashes)])
        self._entries_by_gram = run_offsets(run_start_mask(hashes))
        self._languages = pc.index_in(
            entries["lang"], pa.array(self.languages, entries["lang"].type)
        ).to_numpy()
        self._ranks = entries["rank"].to_numpy() - 1

    def closest(self, content: str) -> tuple[str, float]:
        """Return the language nearest to ``content`` by out-of-place distance, scored as 1 - distance / max distance."""
        ngrams, counts = _count_ngrams(content)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = self._grams.find(
            mix64(ngrams[stable_argsort(counts.max() - counts)[: self.size]])
        )
        ranks = np.flatnonzero(profile >= 0)
        match_indices, entry_indices = list_element_indices(
            self._entries_by_gram, profile[ranks]
        )
        # An n-gram missing from a language gets the maximum penalty, ``size``, so only matches add to the similarity.
        match_scores = self.size - np.abs(
            self._ranks[entry_indices] - ranks[match_indices]
        )
        similarity = np.bincount(
            self._languages[entry_indices], match_scores, len(self.languages)
        )
        best_index = similarity.argmax()
        return self.languages[best_index], float(similarity[best_index]) / (
            self.size * len(profile)
        )


def learn_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Build a profile for each ``lang`` from the n-grams of all its rows. Rows with a null ``lang`` are skipped."""
    labelled = docs.select(text().alias("text"), col("lang").cast("string")).dropna()
    counts = map_slices(
        labelled,
        _count_ngrams_by_language,
        "lang string, gram long, count long",
        _TRAINING_SLICE_BYTES,
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    with working_tables(docs.sparkSession) as store:
        ranked = store(
            totals.select("lang", "gram", rank.alias("rank")).filter(
                col("rank") <= size
            )
        )
        if ranked.filter("rank = 1").count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        return LanguageProfiles(ranked.toArrow(), size)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` between 0 and 1 to ``docs``, both computed solely from the full ``text``.

    A score of 1 means the same n-grams in the same order, and 0 means no overlap. Ties go to the first language by
    name. Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` is empty.
    """
    profiles_broadcast = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify_batch(texts: pa.Array) -> Columns:
        return list(zip(*map(profiles_broadcast.value.closest, _decode_texts(texts))))

    return add_columns(docs, identify_batch, "lang_pred string, score double", text())


@cache
def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _decode_texts(texts: pa.Array) -> list[str]:
    return [data.decode(errors="replace") for data in texts_as_bytes(texts)]


def _grams(content: str) -> Iterator[np.ndarray]:
    """Yield all n-grams, each with its code points packed into one integer. Long texts are processed in chunks."""
    code_points = np.frombuffer(f" {content.lower()} ".encode("utf-32-le"), "<i4")
    is_letter = _build_letter_mask().take(code_points)
    keep_mask = np.ones(len(code_points), bool)
    np.logical_or(is_letter[1:], is_letter[:-1], out=keep_mask[1:])
    characters = ((code_points - ord(" ")) * is_letter + ord(" "))[keep_mask]
    for start in range(0, len(characters) if is_letter.any() else 0, _CHUNK_SIZE):
        unigrams = characters[start : start + _CHUNK_SIZE + 2].astype(np.int64)
        bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
        yield np.concatenate(
            [
                unigrams[:_CHUNK_SIZE],
                bigrams[:_CHUNK_SIZE],
                bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:],
            ]
        )


def _count_ngrams(*contents: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the given texts in ascending order, with their counts."""
    chunk_counts = [
        np.unique(ngrams, return_counts=True)
        for content in contents
        for ngrams in _grams(content)
    ]
    if len(chunk_counts) < 2:
        return (
            chunk_counts[0]
            if chunk_counts
            else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        )
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    sort_order = stable_argsort(ngrams)
    return sum_by_key(ngrams[sort_order], counts[sort_order])


def _count_ngrams_by_language(texts: pa.Array, languages: pa.Array) -> Columns:
    distinct_languages = languages.unique()
    ngrams, counts = zip(
        *(
            _count_ngrams(*_decode_texts(texts.filter(pc.equal(languages, language))))
            for language in distinct_languages
        )
    )
    language_indices = np.repeat(
        np.arange(len(distinct_languages)),
        [len(language_ngrams) for language_ngrams in ngrams],
    )
    return (
        distinct_languages.take(language_indices),
        np.concatenate(ngrams),
        np.concatenate(counts),
    )
