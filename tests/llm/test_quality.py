"""Tests for the Kneser-Ney model against a reference implementation, and for the quality filters that use it."""

from __future__ import annotations

import pickle
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from logweir import scratch
from logweir.llm import kneser_ney
from logweir.llm.arrays import HashIndex, mix64
from logweir.llm.kneser_ney import train_kneser_ney
from logweir.llm.quality import evaluate_quality
from logweir.llm.queries import perplexity_quality
from logweir.llm.tails import TailLookup
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    random_text,
    collect_checked_rows,
    ngrams,
    load_sample_docs,
    load_sample_labels,
    split_on_whitespace,
)

BOUNDARY_TOKEN = None


def zipf_text(seed, length, vocab_size=150):
    ranks = range(1, vocab_size + 1)
    return " ".join(
        f"w{rank}"
        for rank in random.Random(seed).choices(
            ranks, [r**-1.2 for r in ranks], k=length
        )
    )


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney trigram model without pruning."""

    def __init__(self, texts):
        sequences = [
            [BOUNDARY_TOKEN, *split_on_whitespace(text), BOUNDARY_TOKEN]
            for text in texts
        ]
        trigrams = Counter(ngram for words in sequences for ngram in ngrams(words, 3))
        bigrams = Counter(ngram[1:] for ngram in trigrams) + Counter(
            tuple(words[:2]) for words in sequences
        )
        unigrams = Counter(ngram[1:] for ngram in bigrams)
        self.uniform = 1 / (len(unigrams) + 1)
        self.followers = defaultdict(dict)
        self.discounts = []
        for counts in (unigrams, bigrams, trigrams):
            count_of_counts = Counter(counts.values())
            base_discount = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2]
            )
            self.discounts.append(
                [
                    0,
                    *(
                        k
                        - (k + 1)
                        * base_discount
                        * count_of_counts[k + 1]
                        / count_of_counts[k]
                        for k in (1, 2, 3)
                    ),
                ]
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word) if context else self.uniform
        )
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        discounted_mass = sum(discounts[min(count, 3)] for count in counts.values())
        count = counts.get(word, 0)
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def log_perplexity(self, text):
        words = (BOUNDARY_TOKEN, *split_on_whitespace(text), BOUNDARY_TOKEN)
        probs = [
            self.probability(words[max(i - 2, 0) : i], words[i])
            for i in range(1, len(words))
        ]
        return -np.mean(np.log(probs))


@pytest.mark.parametrize(
    ("capacity", "key_limit"),
    [(2_000_000, 2**63 - 1), (40, 2**22)],
    ids=["broadcast", "joined"],
)
def test_unpruned_model_matches_reference_per_language(
    spark, monkeypatch, capacity, key_limit
):
    """A low key limit lets a small vocabulary trigger the overflow that millions of words cause with 64-bit keys."""
    monkeypatch.setattr(kneser_ney, "_KEY_LIMIT", key_limit)
    docs = [
        Doc(seed, zipf_text(seed, 40), "en" if seed % 2 else None) for seed in range(60)
    ]
    model = train_kneser_ney(
        create_docs_df(spark, [*docs, *EDGE_CASE_DOCS[:3]]), capacity, min_count=1
    )
    assert (
        0 < model.head.size <= capacity and 0 < model.vocabulary.words.size <= capacity
    )
    texts = [docs[0].text, docs[1].text, zipf_text(99, 50), "w1", "w1 unseen w2"]
    eval_docs = [
        Doc(i, text, lang) for i, text in enumerate(texts) for lang in ("en", None)
    ] * 2
    rows = collect_checked_rows(
        evaluate_quality(create_docs_df(spark, eval_docs), model)
    )
    reference_models = {
        lang: ReferenceKneserNeyModel(doc.text for doc in docs if doc.lang == lang)
        for lang in ("en", None)
    }
    expected = [
        reference_models[row["lang"]].log_perplexity(row["text"]) for row in rows
    ]
    assert len(rows) == len(eval_docs) and np.log(
        [row["perplexity"] for row in rows]
    ) == pytest.approx(expected)


def test_pruned_model_respects_capacity_and_stays_normalized(spark):
    docs = [
        Doc(seed, zipf_text(seed, 200), "en" if seed % 4 else "de")
        for seed in range(60)
    ]
    model = train_kneser_ney(create_docs_df(spark, docs), capacity=0)
    vocabulary = model.vocabulary
    ngram_rows = model.tail.rows.collect()
    assert model.head.size == 0 and {ngram.order for ngram in ngram_rows} == {1, 2, 3}
    assert vocabulary.token_counts.sum() + vocabulary.tail_count == 60 * 200
    tokens = np.array([ngram.ending for ngram in ngram_rows if ngram.order == 1])
    token_to_index = {
        token: i for i, token in enumerate(tokens[vocabulary.languages_of(tokens) == 1])
    }
    log_probs = np.zeros((len(token_to_index),) * 3)
    rare_token = vocabulary.words.size + 1
    log_probs[..., token_to_index[rare_token]] = np.log(
        vocabulary.words_per_token[rare_token]
    )
    for ngram in ngram_rows:
        ngram_tokens = (
            *divmod(ngram.context, vocabulary.size),
            ngram.ending % vocabulary.size,
        )[-ngram.order :]
        if ngram_tokens[-1] in token_to_index:
            indices = [token_to_index[token] for token in ngram_tokens]
            log_probs[..., *indices] += ngram.weight - ngram.backoff
            log_probs[..., *indices[-2:], :] += ngram.backoff
    assert np.allclose(np.exp(log_probs).sum(axis=2), 1)


def test_rejects_template_text_with_small_broadcast_capacity(spark):
    template = " ".join(f"form{i}" for i in range(80))
    corpus_df = create_docs_df(
        spark,
        [Doc(i, template if i < 10 else zipf_text(i, 120, 3000)) for i in range(210)],
    )
    rows = collect_checked_rows(
        evaluate_quality(corpus_df, train_kneser_ney(corpus_df, capacity=100))
    )
    assert {
        row["doc_id"] for row in rows if row["perplexity"] < row["min_perplexity"]
    } == set(range(10))


def track_shuffle_bytes(spark, monkeypatch):
    """Return a list that records the shuffle bytes written for each table materialized after this call."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    shuffle_bytes = []
    original_stored_at = scratch._stored_at

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    def store_and_measure(df, output_dir):
        existing_files = list_shuffle_files()
        table = original_stored_at(df, output_dir)
        shuffle_bytes.append(
            sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        )
        return table

    monkeypatch.setattr(
        scratch, "_RELEASE_SHUFFLES", dict.fromkeys(scratch._RELEASE_SHUFFLES, "false")
    )
    monkeypatch.setattr(scratch, "_stored_at", store_and_measure)
    return shuffle_bytes


def test_tail_scoring_matches_broadcast_with_peak_shuffle_below_text_size(
    spark, monkeypatch
):
    monkeypatch.setattr("logweir.llm.quality._LEAST_PART_BYTES", 400_000, raising=False)
    docs = [
        *(Doc(seed, zipf_text(seed, 1000)) for seed in range(300)),
        *EDGE_CASE_DOCS[:8],
    ]
    corpus_df = create_docs_df(spark, docs)
    broadcast_model = train_kneser_ney(corpus_df)
    join_model = train_kneser_ney(corpus_df, capacity=200)
    expected = {
        row["doc_id"]: row
        for row in collect_checked_rows(evaluate_quality(corpus_df, broadcast_model))
    }
    shuffle_bytes = track_shuffle_bytes(spark, monkeypatch)
    rows = collect_checked_rows(evaluate_quality(corpus_df, join_model))
    assert broadcast_model.tail.size == 0 and 0 < max(shuffle_bytes) < sum(
        len(doc.text or "") for doc in docs
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(doc.doc_id for doc in docs)
    for row in rows:
        approx_floats = {
            name: pytest.approx(value, rel=1e-9)
            for name, value in row.items()
            if isinstance(value, float)
        }
        assert row | approx_floats == expected[row["doc_id"]]


def test_tail_lookup_sums_repeated_keys_and_skips_missing_keys(spark):
    keys = mix64(np.arange(1, 1001)).view(np.int64).tolist()
    tail = TailLookup(
        spark.createDataFrame(
            [(key, i / 4 - 50) for i, key in enumerate(keys[:900])],
            "key long, w double",
        )
    )
    requests = [
        (0, keys, 1),
        (1, keys[900:], 1),
        (2, [], 1),
        (2**40, keys[:1], 1_200_000),
        (4, keys[899:], 3),
    ]
    requests_df = spark.createDataFrame(
        requests, "asker long, keys array<long>, times int"
    )
    sums_df = tail.sums(
        requests_df.selectExpr(
            "asker", "flatten(array_repeat(keys, times)) AS candidates"
        ),
        "w",
    )
    assert sorted(sums_df.collect()) == [
        (0, 56_137.5),
        (4, 524.25),
        (2**40, -60_000_000),
    ]


def test_counting_pass_emits_one_row_per_word(spark, monkeypatch):
    rows_per_word = Counter()
    original_estimate = kneser_ney._estimate

    def estimate_spy(vocabulary, statistics, store):
        rows_per_word.update(
            row.ending
            for row in statistics.collect()
            if row.statistic == kneser_ney._Statistic.WORD
        )
        return original_estimate(vocabulary, statistics, store)

    monkeypatch.setattr(kneser_ney, "_estimate", estimate_spy)
    train_kneser_ney(
        create_docs_df(spark, [Doc(seed, zipf_text(seed, 200)) for seed in range(20)]),
        passes=1,
    )
    assert set(rows_per_word.values()) == {1}


def test_hash_index_serializes_only_its_hashes():
    hashes = np.sort(mix64(np.arange(50_000)))
    pickled = pickle.dumps(HashIndex(hashes[1:]))
    assert len(pickled) < 1.01 * hashes.nbytes
    assert pickle.loads(pickled).find(hashes).tolist() == list(
        range(-1, len(hashes) - 1)
    )


def expected_quality_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(ngrams(words, 3))
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(ngrams(words, 3))
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def test_applies_min_and_max_perplexity_per_language(spark):
    docs = [
        *(Doc(seed, zipf_text(seed, 120, 3000), "en") for seed in range(100, 300)),
        *(Doc(seed, random_text(seed, 120, 300), "de") for seed in range(300, 400)),
        Doc(1, random_text(1, 120, 10**6), "en"),
        *(
            Doc(doc_id, " ".join(f"form{i}" for i in range(80)), "en")
            for doc_id in range(2, 12)
        ),
        Doc(12, "a <b> c\n\n\n a <b> c\na <b> c\n \n \n#é$"),
        *EDGE_CASE_DOCS[:8],
    ]
    corpus_df = create_docs_df(spark, docs, ["kept", "perplexity", "language"])
    rows = collect_checked_rows(
        evaluate_quality(corpus_df, train_kneser_ney(corpus_df))
    )
    by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(docs) and all(
        expected_quality_metrics(row["text"]).items() <= row.items() for row in rows
    )
    assert all(by_id[doc_id]["kept"] for doc_id in (*range(100, 400), 9005))
    assert (
        by_id[1]["perplexity"] > by_id[1]["max_perplexity"]
        and by_id[2]["perplexity"] < by_id[2]["min_perplexity"]
    )
    assert not any(by_id[doc_id]["kept"] for doc_id in (1, 2, 12, 9001, 9002, 9003))
    assert (
        by_id[300]["min_perplexity"] > by_id[100]["perplexity"]
        and by_id[9001]["perplexity"] is None
    )


@pytest.mark.parametrize(
    "docs",
    [(), EDGE_CASE_DOCS[:3], EDGE_CASE_DOCS[8:]],
    ids=["empty", "wordless", "very long"],
)
def test_computes_metrics_for_edge_case_corpora(spark, docs):
    rows = collect_checked_rows(
        evaluate_quality(
            create_docs_df(spark, docs), train_kneser_ney(create_docs_df(spark, docs))
        )
    )
    assert len(rows) == len(docs) and all(
        expected_quality_metrics(row["text"]).items() <= row.items() for row in rows
    )
    assert all(row["kept"] != row["base_failed"] for row in rows)


def test_job_keeps_high_quality_and_rejects_low_quality_documents(spark, sample_dir):
    rows = {
        row.doc_id: row.asDict()
        for row in perplexity_quality(spark, sample_dir).collect()
    }
    assert all(
        expected_quality_metrics(doc.text).items() <= rows[doc.doc_id].items()
        for doc in load_sample_docs(sample_dir)
    )
    kept_by_label = defaultdict(list)
    for doc_id, label in load_sample_labels(sample_dir, "quality").items():
        if not rows[doc_id]["base_failed"]:
            kept_by_label[label].append(rows[doc_id]["kept"])
    assert np.mean(kept_by_label[1]) > 0.95 and np.mean(kept_by_label[0]) < 0.6
