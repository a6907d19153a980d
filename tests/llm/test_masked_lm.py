"""Tests for window network gradients and masked language model training and scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logweir.llm.masked_lm import (
    TrainingConfig,
    score_pseudo_likelihood,
    train_masked_model,
)
from logweir.llm.queries import pseudo_likelihoods
from logweir.llm.window_network import WindowNetwork
from logweir.llm.words import SPLIT_ON_WHITESPACE, Words
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    collect_checked_rows,
    load_sample_labels,
    split_on_whitespace,
)

NUM_PAIRS = 8
TRAINING = TrainingConfig(batch=64, words_per_replica=1000)


def paired_text(seed):
    """Generate pairs like "a3 b3". Only the next word predicts an a-word, and only the previous word a b-word."""
    return " ".join(
        f"a{pair_id} b{pair_id}"
        for pair_id in random.Random(seed).choices(range(NUM_PAIRS), k=50)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return create_docs_df(spark, [Doc(seed, paired_text(seed)) for seed in range(400)])


@pytest.fixture(scope="module")
def model(corpus):
    return train_masked_model(corpus, training=TRAINING)


def log_probabilities(model, *texts):
    return model.word_log_probabilities(
        Words(pa.array(texts, pa.string()), SPLIT_ON_WHITESPACE)
    )


def test_gradient_matches_finite_differences():
    network = WindowNetwork(reach=1, embedded_words=3, embedding=2, hidden=4, classes=3)
    rng = np.random.default_rng(1)
    parameters = rng.normal(size=len(network.initial_parameters(rng)))
    examples = rng.integers(network.padding + 1, size=(30, 2)), rng.integers(3, size=30)

    def loss(weights):
        return -network.log_probabilities(weights, *examples).sum()

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert network.gradient(parameters, *examples) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_predicts_held_out_words_from_left_and_right_context(model):
    probs = np.exp(log_probabilities(model, paired_text(1000)))
    assert probs[0::2].mean() > 4 / NUM_PAIRS and probs[1::2].mean() > 4 / NUM_PAIRS


def test_masked_word_probabilities_sum_to_one_and_are_batch_independent(model):
    candidates = [
        f"{prefix}{pair_id}" for prefix in "ab" for pair_id in range(NUM_PAIRS)
    ]
    scores = log_probabilities(
        model, *(f"a1 b1 {word} b2" for word in [*candidates, "unseen"])
    ).reshape(-1, 4)
    assert np.exp(scores[:, 2]).sum() == pytest.approx(1, abs=1e-4)
    assert scores[2] == pytest.approx(log_probabilities(model, "a1 b1 a2 b2"), abs=1e-4)


def test_training_is_independent_of_partitioning(corpus, model):
    assert (
        train_masked_model(corpus.repartition(7), training=TRAINING).parameters
        == model.parameters
    ).all()


def test_score_is_sum_of_word_log_probabilities(spark, model):
    docs = [Doc(1, paired_text(1001)), *EDGE_CASE_DOCS]
    rows = collect_checked_rows(
        score_pseudo_likelihood(create_docs_df(spark, docs, ["n_tokens"]), model)
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(doc.doc_id for doc in docs)
    for row in rows:
        count = len(split_on_whitespace(row["text"]))
        total = log_probabilities(model, row["text"]).sum()
        assert (row["n_tokens"], row["pseudo_log_likelihood"]) == (
            count,
            pytest.approx(total, rel=1e-4),
        )
        assert row["pseudo_perplexity"] == (
            pytest.approx(math.exp(-total / count), rel=1e-3) if count else None
        )


def test_words_outside_broadcast_vocabulary_are_weighted_by_frequency(spark):
    counts = {
        "top": 300,
        "next": 200,
        "often": 40,
        "seldom": 8,
        "twice": 2,
        "once": 1,
        "single": 1,
    }
    corpus_df = create_docs_df(
        spark,
        [Doc(i, f"{word} " * count) for i, (word, count) in enumerate(counts.items())],
    )
    small_model = train_masked_model(corpus_df, training=TrainingConfig(capacity=2))
    docs = [Doc(i, word) for i, word in enumerate(counts)] * 2 + [
        Doc(20, "often often"),
        Doc(21, "once once"),
    ]
    rows = collect_checked_rows(
        score_pseudo_likelihood(
            create_docs_df(spark, [*docs, *EDGE_CASE_DOCS[:3]]), small_model
        )
    )
    probs = {row["text"]: math.exp(row["pseudo_log_likelihood"]) for row in rows}
    assert [
        probs[word] / probs["once"] for word in ("often", "seldom", "twice")
    ] == pytest.approx([40, 8, 2], 1e-4)
    assert probs["often often"] / probs["once once"] == pytest.approx(40**2, rel=1e-4)
    assert sum(probs[word] for word in counts) == pytest.approx(1, abs=1e-4)
    assert (
        len(rows) == len(docs) + 3
        and probs[None] == 1
        and small_model.vocabulary.words.size == 2
    )


@pytest.mark.parametrize(
    "docs", [(), EDGE_CASE_DOCS[:3], EDGE_CASE_DOCS], ids=["empty", "wordless", "odd"]
)
def test_training_handles_edge_case_corpora(spark, docs):
    rows = collect_checked_rows(
        score_pseudo_likelihood(
            create_docs_df(spark, docs), train_masked_model(create_docs_df(spark, docs))
        )
    )
    assert len(rows) == len(docs) and all(
        -math.inf < row["pseudo_log_likelihood"] <= 0 for row in rows
    )


def test_highest_perplexity_samples_are_low_quality(spark, sample_dir):
    labels = load_sample_labels(sample_dir, "quality")
    scored = (
        pseudo_likelihoods(spark, sample_dir)
        .filter("n_tokens >= 50")
        .sort("pseudo_perplexity")
        .collect()
    )
    assert (
        np.mean([labels[row.doc_id] for row in scored if row.doc_id in labels][-10:])
        <= 0.2
    )
