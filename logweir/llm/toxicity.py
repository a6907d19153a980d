"""Document toxicity scoring using ordinal regression on bag-of-words features.

A *term* is a lowercased word, split on punctuation, or a short byte prefix of one, which acts as a stem.
Each term is a feature with the value ``log2(1 + occurrences)``. Values are not normalised by text length, so
surrounding non-toxic text does not dilute toxic content.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from logweir.llm.arrays import (
    HashIndex,
    to_arrow_lists,
    distinct_per_list,
    flatten_lists,
    parent_indices,
)
from logweir.llm.frames import Columns, add_columns, map_slices, text
from logweir.llm.ordinal import SparseColumns, fit_ordinal, sigmoid
from logweir.llm.words import LOWER_SPLIT_ON_PUNCTUATION, Words
from logweir.scratch import Materializer, working_tables

_STEM_BYTES = (4, 5, 6, 7)
# Terms below this document frequency are excluded from feature selection.
_MIN_EXAMPLES_PER_TERM = 3
_SCREENING_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled texts, represented as term counts over ``vocabulary``."""

    vocabulary: HashIndex
    counts: SparseColumns
    grades: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per ``vocabulary`` term and thresholds between adjacent, ascending ``grades``."""

    vocabulary: HashIndex
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def grade_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        text_indices, features, counts = _term_counts(self.vocabulary, texts)
        scores = np.bincount(
            text_indices, self.weights[features] * np.log2(1 + counts), len(texts)
        )
        exceedance_probs = sigmoid(scores[:, None] - self.thresholds)
        return -np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)


def collect_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    max_examples: int = 20_000,
    max_terms: int = 2_048,
) -> TrainingExamples:
    """Collect training examples from documents whose ``doc_id`` has a non-null integer ``grade_col`` in ``labels``.

    Grade 0 is non-toxic. At most ``max_examples`` documents are sampled by id hash. An id with several labels takes the
    highest, and identical texts are deduplicated to their rounded mean grade. Feature selection runs in Spark, and only
    the counts of the ``max_terms`` terms most associated with the grade are collected.
    """
    graded = labels.select("doc_id", col(grade_col).cast("int").alias("grade")).dropna()
    matched = (
        graded.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)

    with working_tables(docs.sparkSession) as materialize:
        texts = docs.select("doc_id", text().alias("text")).join(
            broadcast(materialize(sample)), "doc_id"
        )
        examples = materialize(
            texts.groupBy("text").agg(F.round(avg("grade")).cast("int").alias("grade"))
        )
        vocabulary = _select_informative_terms(examples, max_terms, materialize)
        count_terms = partial(_term_count_lists, vocabulary)
        counted = add_columns(
            examples, count_terms, "terms array<int>, counts array<int>", "text"
        )
        table = (
            counted.select(xxhash64("text").alias("order"), "grade", "terms", "counts")
            .toArrow()
            .sort_by("order")
        )

    (terms, offsets), (counts, _) = (
        flatten_lists(table[name].combine_chunks()) for name in ("terms", "counts")
    )
    term_order = np.argsort(terms.to_numpy(), kind="stable")
    term_offsets = np.searchsorted(
        terms.to_numpy()[term_order], np.arange(vocabulary.size + 1)
    )
    matrix = SparseColumns(
        parent_indices(offsets)[term_order], counts.to_numpy()[term_order], term_offsets
    )
    return TrainingExamples(vocabulary, matrix, table["grade"].to_numpy())


def fit_severity_model(examples: TrainingExamples) -> SeverityModel:
    """Fit a cumulative-link model. It predicts the sole grade if there is only one, or 0 if there are no examples."""
    if not len(examples.grades):
        return SeverityModel(
            examples.vocabulary, np.zeros(0), np.zeros(0), np.zeros(1, int)
        )
    grades, levels = np.unique(examples.grades, return_inverse=True)
    weights, thresholds = fit_ordinal(
        replace(examples.counts, values=np.log2(1 + examples.counts.values)), levels
    )
    return SeverityModel(examples.vocabulary, weights, thresholds, grades)


def grade_binary_labels(
    examples: TrainingExamples, num_toxic_grades: int = 3
) -> TrainingExamples:
    """Convert binary toxicity labels to severity grades.

    A model fitted to the binary labels scores each example. Toxic examples are then bucketed by score into
    ``num_toxic_grades`` quantiles, numbered from 1. Tied examples all get the lower grade.
    """
    is_toxic = examples.grades > 0
    counts = examples.counts
    if not is_toxic.any():
        return examples
    weights = fit_severity_model(replace(examples, grades=is_toxic.astype(int))).weights
    scores = np.bincount(
        counts.rows,
        weights[parent_indices(counts.bounds)] * np.log2(1 + counts.values),
        len(is_toxic),
    )
    cutoffs = np.quantile(
        scores[is_toxic], np.arange(1, num_toxic_grades) / num_toxic_grades
    )
    return replace(examples, grades=is_toxic * (1 + np.searchsorted(cutoffs, scores)))


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, the most likely ``grade``, ``p_toxic`` and ``toxic`` to ``docs``.

    ``p_toxic`` is the probability of a grade above 0, and a document is ``toxic`` if that exceeds ``threshold``. Ties
    resolve to the lowest grade. Null and empty texts are scored like any text with no vocabulary terms.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        probs = model_bc.value.grade_probabilities(texts)
        grades = model_bc.value.grades
        p_toxic = probs[:, grades > 0].sum(axis=1)
        return (
            (probs * grades).sum(axis=1),
            grades[probs.argmax(axis=1)],
            p_toxic,
            p_toxic > threshold,
        )

    return add_columns(
        docs,
        score_batch,
        "expected_severity double, grade int, p_toxic double, toxic boolean",
        text(),
    )


def _select_informative_terms(
    examples: DataFrame, max_terms: int, materialize: Materializer
) -> HashIndex:
    """Select the terms that best separate the lowest grade from the rest, using a likelihood-ratio test.

    By the Chernoff bound, about one of ``n`` terms exceeds a ratio of ``n`` by chance. Using that as the threshold
    excludes rare words that appear in a few toxic texts by coincidence. Ties are broken by hash.
    """
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return HashIndex(np.zeros(0, np.uint64))
    lowest_share = grade_counts[min(grade_counts)] / sum(grade_counts.values())
    labelled = examples.select(
        "text", (col("grade") > min(grade_counts)).alias("is_above")
    )
    counts = map_slices(
        labelled,
        _document_frequencies,
        "term long, holders long, lowest long",
        _SCREENING_SLICE_BYTES,
    )
    terms = counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("lowest").alias("lowest")
    )
    candidates = materialize(terms.filter(col("holders") >= _MIN_EXAMPLES_PER_TERM))

    def llr_term(observed: Column, expected_share: float) -> Column:
        return observed * log(
            greatest(observed, lit(1)) / (col("holders") * expected_share)
        )

    log_ratio = llr_term(col("lowest"), lowest_share) + llr_term(
        col("holders") - col("lowest"), 1 - lowest_share
    )
    significant = candidates.filter(log_ratio > math.log1p(candidates.count()))
    top_terms = significant.orderBy(desc(log_ratio), "term").limit(max_terms).toArrow()
    return HashIndex(np.sort(top_terms["term"].to_numpy().view(np.uint64)))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all term hashes and their per-text offsets. Stem lengths that exceed a word's length are skipped."""
    words = Words(texts, LOWER_SPLIT_ON_PUNCTUATION)
    hashes_by_word = np.column_stack(
        [words.hashes, *map(words.beginnings, _STEM_BYTES)]
    )
    is_distinct = hashes_by_word != words.hashes[:, None]
    is_distinct[:, 0] = True
    term_indices = np.flatnonzero(is_distinct)
    return hashes_by_word.ravel()[term_indices], np.searchsorted(
        term_indices, words.bounds * hashes_by_word.shape[1]
    )


def _document_frequencies(texts: pa.Array, is_above: pa.Array) -> Columns:
    """Return each term with its document frequency, both overall and within the lowest grade."""
    hashes, offsets = distinct_per_list(*_hash_terms(texts))
    terms, doc_freqs = np.unique(hashes, return_counts=True)
    above_indices = np.searchsorted(
        terms,
        hashes[np.repeat(is_above.to_numpy(zero_copy_only=False), np.diff(offsets))],
    )
    return (
        terms.view(np.int64),
        doc_freqs,
        doc_freqs - np.bincount(above_indices, minlength=len(terms)),
    )


def _term_counts(
    vocabulary: HashIndex, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term counts in COO format (text index, vocabulary index, count), ordered by text."""
    hashes, offsets = _hash_terms(texts)
    features = vocabulary.find(hashes)
    matched = np.flatnonzero(features >= 0)
    text_indices = np.searchsorted(offsets, matched, "right") - 1
    packed_keys, counts = np.unique(
        text_indices << 32 | features[matched], return_counts=True
    )
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def _term_count_lists(vocabulary: HashIndex, texts: pa.Array) -> Columns:
    text_indices, features, counts = _term_counts(vocabulary, texts)
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return to_arrow_lists(features, offsets), to_arrow_lists(counts, offsets)
