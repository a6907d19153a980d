"""Tests for benchmark decontamination, checked against a brute-force n-gram search."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from logweir.duckdb_sql import load_statement
from logweir.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from logweir.llm.queries import benchmark_contamination
from logweir.llm.words import LOWER_SPLIT_ON_PUNCTUATION, Words
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    ascii_lower,
    create_docs_df,
    random_text,
    collect_checked_rows,
    ngrams,
)

QUESTION = random_text(1, 20)
QUESTION_PREFIX = " ".join(QUESTION.split()[:13])
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, QUESTION_PREFIX),
    (2, "Été, short item!"),
    (None, "no id"),
    (3, "?!"),
    (4, None),
]
DOCS = [
    Doc(1, f"Before. {QUESTION.upper().replace(' ', ' - ')}, after"),
    Doc(2, " ".join(QUESTION.split()[:12])),
    Doc(3, f"{QUESTION_PREFIX} {random_text(3, 247)}"),
    Doc(4, f"{random_text(4, 100)}, «a» {QUESTION_PREFIX}. {random_text(5, 147)}"),
    Doc(5, "Été SHORT item"),
    Doc(6, "été short item; no ID"),
    Doc(7, "ends with no"),
    Doc(8, "id comes first"),
    *EDGE_CASE_DOCS,
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def expected_contamination(text):
    def tokenize(content):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(content))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        n = min(len(tokenize(item_text)), 13)
        item_ngrams = set(ngrams(tokenize(item_text), n)) - {()}
        for start, ngram in enumerate(ngrams(words, n)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        0 < len(matched_positions) >= len(words) / 20,
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 90])
def test_matches_brute_force_search_regardless_of_index_sharding(spark, index_bytes):
    docs_df = create_docs_df(
        spark, DOCS, ["n_hit", "hit_spans", "item_ids", "contaminated"]
    )
    rows = collect_checked_rows(
        find_contamination(docs_df, create_benchmark_df(spark), index_bytes=index_bytes)
    )
    assert len(rows) == len(DOCS)
    for row in rows:
        assert (
            row["n_words"],
            row["n_hit"],
            row["item_ids"],
            row["contaminated"],
        ) == expected_contamination(row["text"])
    assert {row["doc_id"] for row in rows if row["contaminated"]} == {1, 3, 5, 6}


def test_drops_contaminated_documents_and_strips_remaining_matches(spark):
    cleaned_texts = {
        row["doc_id"]: row["text"]
        for row in collect_checked_rows(
            decontaminate(create_docs_df(spark, DOCS[:10]), create_benchmark_df(spark))
        )
    }
    assert cleaned_texts == {
        doc.doc_id: doc.text and doc.text.replace(QUESTION_PREFIX, "")
        for doc in DOCS[:10]
        if doc.doc_id in cleaned_texts
    }
    assert set(cleaned_texts) == {2, 4, 7, 8, 9001, 9002}


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", property(lambda words: np.zeros(len(words), np.uint64))
    )
    index = BenchmarkIndex(
        pa.table({"item_id": ["1", "2", "3"], "text": ["a b", "c d", "a b"]}), 13
    )
    starts, _, item_indices = index.window_sets[0].search(
        Words(pa.array(["x y a b c"]), LOWER_SPLIT_ON_PUNCTUATION)
    )
    assert set(starts) == {2} and set(item_indices) == {0, 2}


def test_empty_inputs_produce_no_matches(spark):
    assert (
        collect_checked_rows(
            decontaminate(create_docs_df(spark, []), create_benchmark_df(spark))
        )
        == []
    )
    assert len(
        collect_checked_rows(
            decontaminate(create_docs_df(spark, DOCS), create_benchmark_df(spark, []))
        )
    ) == len(DOCS)


def test_job_matches_reference_sql_without_shuffle(spark, sample_dir, capsys):
    result_df = benchmark_contamination(spark, sample_dir)
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_matches_sql(result_df, load_statement("benchmark_contamination"), sample_dir)
