"""Tests for suffix arrays and substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logweir.llm import repeats
from logweir.llm.queries import repeated_passages
from logweir.llm.repeats import find_repeats, remove_repeats
from logweir.llm.suffix_arrays import SuffixArray
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    random_text,
    collect_checked_rows,
    load_sample_docs,
    split_on_whitespace,
)


def expected_spans(docs, length, keep_first, tokenize=str.encode):
    sorted_docs = sorted(
        {(doc.doc_id, doc.text) for doc in docs},
        key=lambda doc: (doc[0] is None, doc[0] or 0),
    )
    tokenized = [tokenize(text or "") for _, text in sorted_docs]
    windows = [
        [hash(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]
        for tokens in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    spans = {}
    for doc, tokens, doc_windows in zip(sorted_docs, tokenized, windows):
        repeat_mask = bytearray(len(tokens))
        for i, window in enumerate(doc_windows):
            if window in seen or (counts[window] > 1 and not keep_first):
                repeat_mask[i : i + length] = b"x" * length
            seen.add(window)
        spans[doc] = [match.span() for match in re.finditer(b"x+", repeat_mask)]
    return spans


def expected_word_spans(docs, length, keep_first):
    return expected_spans(
        docs, length, keep_first, lambda text: tuple(split_on_whitespace(text))
    )


def assert_spans_match(spark, docs, length, keep_first, **options):
    rows = collect_checked_rows(
        find_repeats(
            create_docs_df(spark, docs, ["repeat_spans"]), length, keep_first, **options
        )
    )
    actual = {
        (row["doc_id"], row["text"]): [
            tuple(span.values()) for span in row["repeat_spans"]
        ]
        for row in rows
    }
    assert len(rows) == len(docs) and actual == expected_spans(docs, length, keep_first)


@settings(deadline=None)
@given(
    st.text("ab\x00", min_size=1, max_size=40), st.integers(1, 3), st.integers(1, 60)
)
def test_longest_previous_factors_match_brute_force(text, num_copies, depth):
    data = (text * num_copies).encode()
    depth = min(depth, len(data))
    starts = range(len(data) - depth + 1)
    suffixes = SuffixArray(np.frombuffer(data, np.uint8), np.array(starts), depth)

    def common_prefix_length(left, right):
        return len(
            os.path.commonprefix(
                [data[left : left + depth], data[right : right + depth]]
            )
        )

    assert suffixes.positions.tolist() == sorted(
        starts, key=lambda pos: data[pos : pos + depth]
    )
    for pos, length, source in zip(
        suffixes.positions, *suffixes.longest_previous_factors()
    ):
        assert length == max(
            (common_prefix_length(pos, prev_pos) for prev_pos in range(pos)), default=0
        )
        assert (
            (source == -1)
            if length == 0
            else (source < pos and common_prefix_length(pos, source) == length)
        )


@pytest.mark.parametrize("keep_first", [True, False])
def test_byte_spans_match_brute_force(spark, keep_first):
    passage = random_text(1, 300)
    docs = [
        Doc(20, f"<{passage[:400]}>{random_text(2, 80)}<{passage[500:899]}>"),
        Doc(10, f"[{passage[:400]}]{random_text(3, 80)}[{passage[500:899]}]"),
        Doc(30, f"{random_text(4, 90)}|{random_text(5, 40)}|{random_text(4, 90)}"),
        Doc(40, "ab" * 201),
        Doc(50, random_text(6, 80) + passage[1000:1300]),
        Doc(51, passage[1300:1600] + random_text(7, 80)),
        Doc(52, passage[1000:1600]),
        *(Doc(60 + i, random_text(8, 200)) for i in range(4)),
        *EDGE_CASE_DOCS,
    ]
    assert_spans_match(spark, docs, 400, keep_first)


@pytest.mark.parametrize("length, keep_first", [(400, True), (30, False), (3, True)])
def test_low_pieces_per_core_limit_does_not_change_spans(spark, length, keep_first):
    rng = random.Random(length)
    passage = random_text(1, length)

    def sample_excerpt():
        start = rng.randrange(length)
        return (
            random_text(rng.randrange(9), 3)
            + passage[start : start + rng.randrange(length // 2, 2 * length)]
        )

    docs = [Doc(doc_id, sample_excerpt() + sample_excerpt()) for doc_id in range(60)]
    assert_spans_match(spark, docs, length, keep_first, pieces_per_core=2)


@pytest.mark.parametrize("keep_first", [True, False])
def test_marks_heavily_duplicated_text_with_minimal_shuffle(
    spark, monkeypatch, keep_first
):
    shuffled_counts = []
    original_merge = repeats._merge_copies

    def merge_spy(pieces_df, store):
        shuffled_counts.append(pieces_df.count())
        return original_merge(pieces_df, store)

    monkeypatch.setattr(repeats, "_merge_copies", merge_spy)
    duplicates = [Doc(doc_id, random_text(1, 100)) for doc_id in range(1000, 0, -1)]
    docs = [
        *duplicates,
        *duplicates[-1:] * 9,
        Doc(2000, "ha " * 5000),
        *[Doc(2001, random_text(2, 100))] * 9,
    ]
    assert_spans_match(spark, docs, 400, keep_first)
    assert sum(shuffled_counts) < len(duplicates) / 10


@pytest.mark.parametrize(
    "length, keep_first, pieces_per_core",
    [(51, False, 256), (51, True, 2), (1, True, 256)],
)
def test_word_spans_match_brute_force(spark, length, keep_first, pieces_per_core):
    rng = random.Random(length)
    passage = random_text(1, 150).split()

    def sample_excerpt():
        start = rng.randrange(50)
        words = (
            random_text(rng.randrange(9), 3).split()
            + passage[start : start + rng.randrange(10, 100)]
        )
        return rng.choice([" ", "\n", " \t"]).join(words)

    docs = [
        *(
            Doc(doc_id, f"{sample_excerpt()} {sample_excerpt()}")
            for doc_id in range(60)
        ),
        Doc(60, "ha " * 52),
        *EDGE_CASE_DOCS,
    ]
    rows = collect_checked_rows(
        find_repeats(
            create_docs_df(spark, docs, ["word_spans"]),
            400,
            keep_first,
            pieces_per_core,
            length,
        )
    )
    assert len(rows) == len(docs)
    byte_spans = expected_spans(docs, 400, keep_first)
    word_spans = expected_word_spans(docs, length, keep_first)
    for column, expected in (("repeat_spans", byte_spans), ("word_spans", word_spans)):
        actual = {
            (row["doc_id"], row["text"]): [tuple(span.values()) for span in row[column]]
            for row in rows
        }
        assert actual == expected


def test_texts_below_min_words_have_no_word_spans(spark):
    docs = [Doc(1, " " * 500), Doc(2, "x" * 500), Doc(3, None)]
    assert [
        row["word_spans"]
        for row in collect_checked_rows(
            find_repeats(create_docs_df(spark, docs), min_words=51)
        )
    ] == [[], [], []]


def test_job_reports_repeats_over_fifty_words_below_removal_threshold(spark, tmp_path):
    over_fifty = random_text(1, 51)
    fifty = random_text(2, 50)
    long_words = random_text(3, 40).replace("w", "longword")
    assert len(over_fifty) < 400 < len(long_words)
    passages = [
        over_fifty,
        over_fifty.replace(" ", "\n"),
        fifty,
        fifty,
        long_words,
        long_words,
        random_text(4, 200),
    ]
    docs = [
        Doc(i, f"{random_text(10 + i, 30)}{i} {passage} {i}{random_text(20 + i, 30)}")
        for i, passage in enumerate(passages)
    ]
    create_docs_df(spark, [*docs, Doc(7, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = repeated_passages(spark, str(tmp_path)).sort("doc_id")
    assert result_df.select(
        "n_removed", "n_repeated_words", "has_repeats"
    ).collect() == [
        *[(0, 51, True)] * 2,
        *[(0, 0, False)] * 2,
        *[(len(long_words) + 2, 0, True)] * 2,
        *[(0, 0, False)] * 2,
    ]


def test_removes_later_duplicates_without_splitting_multibyte_characters(spark):
    docs = [
        Doc(1, "ä shared passage ä"),
        Doc(2, "A Ĥ shared passage ö Z"),
        Doc(3, None),
    ]
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_checked_rows(remove_repeats(create_docs_df(spark, docs), 10))
    }
    assert actual == {1: docs[0].text, 2: "A  Z", 3: None}


def test_empty_input_returns_no_rows(spark):
    assert collect_checked_rows(remove_repeats(create_docs_df(spark, []))) == []


def test_job_matches_brute_force(spark, samples):
    data_dir, expected = str(samples / "sf0.001"), []
    word_spans = expected_word_spans(load_sample_docs(data_dir), 51, keep_first=False)
    for (doc_id, text), spans in expected_spans(
        load_sample_docs(data_dir), 400, keep_first=False
    ).items():
        deduplicated = bytearray(data := text.encode())
        for start, end in reversed(spans):
            del deduplicated[start:end]
        removal_stats = (
            len(data),
            len(data) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        n_repeated_words = sum(end - start for start, end in word_spans[doc_id, text])
        expected.append(
            (doc_id, *removal_stats, n_repeated_words, bool(spans or n_repeated_words))
        )
    assert sorted(repeated_passages(spark, data_dir).collect()) == expected
