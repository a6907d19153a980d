"""Tests for language identification against a reference out-of-place distance and on held-out documents."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest

from logweir.llm.language_id import identify_language, learn_profiles
from logweir.llm.queries import language_predictions
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    collect_checked_rows,
    load_sample_docs,
)

PROFILE_SIZE = 25
TRAINING_DOCS = [
    Doc(1, "The cat sat on the mat, with the hat.", "en"),
    Doc(2, "That thing is 100% theirs", "en"),
    Doc(3, "Über die Brücke gehen die Kühe", "de"),
    Doc(4, "Über die Brücke gehen die Kühe", "at"),
    Doc(5, "日本語の文章です", "ja"),
    Doc(6, "zzz zzz", None),
    Doc(7, None, "xx"),
    Doc(8, "123", "yy"),
]


def build_ngram_profile(*texts):
    counts = Counter()
    for text in texts:
        if words := "".join(
            c if c.isalpha() else " " for c in (text or "").lower()
        ).split():
            padded = f" {' '.join(words)} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


def closest(text):
    text_profile = build_ngram_profile(text)
    distances = []
    for lang in ("at", "de", "en", "ja"):
        lang_profile = build_ngram_profile(
            *(doc.text for doc in TRAINING_DOCS if doc.lang == lang)
        )
        distances.append(
            (
                sum(
                    (
                        abs(lang_profile.index(g) - rank)
                        if g in lang_profile
                        else PROFILE_SIZE
                    )
                    for rank, g in enumerate(text_profile)
                ),
                lang,
            )
        )
    distance, lang = min(distances)
    return (
        (lang, pytest.approx(1 - distance / PROFILE_SIZE / len(text_profile)))
        if text_profile
        else ("und", 0.0)
    )


def test_predicts_language_with_minimum_out_of_place_distance(spark):
    docs = [
        *TRAINING_DOCS,
        Doc(10, "DIE KÜHE", "en"),
        Doc(11, "文章"),
        Doc(12, "1 + ² = …"),
        Doc(13, "ω"),
        *EDGE_CASE_DOCS,
    ]
    profiles = learn_profiles(create_docs_df(spark, TRAINING_DOCS), PROFILE_SIZE)
    rows = collect_checked_rows(
        identify_language(create_docs_df(spark, docs, ["score", "lang_pred"]), profiles)
    )
    assert len(rows) == len(docs)
    for row in rows:
        assert (row["lang_pred"], row["score"]) == closest(row["text"])


def test_empty_training_set_predicts_undetermined(spark):
    profiles = learn_profiles(create_docs_df(spark, []))
    assert {
        row["lang_pred"]
        for row in collect_checked_rows(
            identify_language(create_docs_df(spark, TRAINING_DOCS), profiles)
        )
    } == {"und"}
    assert (
        collect_checked_rows(identify_language(create_docs_df(spark, []), profiles))
        == []
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {doc.doc_id: doc.lang for doc in load_sample_docs(sample_dir)}
    held_out = language_predictions(spark, sample_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
