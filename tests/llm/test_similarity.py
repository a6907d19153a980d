"""Tests for PartEnum signatures and the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from logweir.duckdb_sql import load_statement
from logweir.llm import similarity
from logweir.llm.partenum import PartEnum
from logweir.llm.queries import near_duplicate_groups
from logweir.llm.similarity import drop_near_duplicates, group_near_duplicates
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    ascii_lower,
    create_docs_df,
    random_text,
    collect_checked_rows,
    ngrams,
    split_on_whitespace,
)


def brute_force_groups(docs, length, percent):
    tokenized = [split_on_whitespace(ascii_lower(doc.text)) for doc in docs]
    shingles = [
        set(ngrams(tokens, min(length, len(tokens)))) - {()} for tokens in tokenized
    ]
    groups = [{i} for i in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    ids = [{docs[member].doc_id for member in group} - {None} for group in groups]
    return {
        doc[:2]: (len(shingles[i]), min(ids[i], default=None), len(groups[i]))
        for i, doc in enumerate(docs)
    }


def assert_groups_match(spark, docs, length=5, percent=75):
    rows = collect_checked_rows(
        group_near_duplicates(
            create_docs_df(spark, docs, ["component_id", "digest"]), length, percent
        )
    )
    actual = {
        (r["doc_id"], r["text"]): (
            r["n_shingles"],
            r["component_id"],
            r["component_size"],
        )
        for r in rows
    }
    assert len(rows) == len(docs) and actual == brute_force_groups(
        docs, length, percent
    )


@pytest.mark.parametrize("percent", [30, 75, 95, 100])
def test_shared_signatures_exceed_drop_budget_at_threshold(percent):
    rng, sets = random.Random(percent), []
    for _ in range(3000):
        common = [
            rng.getrandbits(63)
            for _ in range(rng.choice([1, 2, 3, 3, 6, 9, rng.randrange(1, 200)]))
        ]
        extra = [
            rng.getrandbits(63)
            for _ in range(len(common) * 100 // percent - len(common))
        ]
        split_index = rng.randint(0, len(extra))
        sets += [common + extra[:split_index], common + extra[split_index:]]
    band_signatures = defaultdict(set)
    drop_budgets = defaultdict(dict)
    signatures, bands, budgets, set_ids = PartEnum(percent).sign(
        pa.array(sets), pa.array(range(len(sets)))
    )
    for signature, band, budget, set_id in zip(
        signatures.tolist(), bands.tolist(), budgets, set_ids.to_pylist()
    ):
        band_signatures[set_id, band].add(signature)
        drop_budgets[set_id][band] = budget
    for i in range(0, len(sets), 2):
        band = max(min(drop_budgets[i]), min(drop_budgets[i + 1]))
        assert len(band_signatures[i, band] & band_signatures[i + 1, band]) > max(
            drop_budgets[i][band], drop_budgets[i + 1][band], 0
        )


def test_groups_are_transitive_and_respect_exact_threshold(spark):
    words = random_text(1, 400, vocabulary=10**9).split()
    docs = [
        *(
            Doc(50 - step, " ".join(words[10 * step : 10 * step + 74]))
            for step in range(6)
        ),
        Doc(60, " ".join(words[200:279])),
        Doc(61, " ".join(words[200:304])),
        Doc(62, " ".join(words[226:304])),
        Doc(70, "Two  WORDS"),
        Doc(71, "two\twords\n"),
        Doc(72, "words two"),
        Doc(73, "Äh"),
        Doc(74, "äh"),
        Doc(75, ""),
        Doc(76, EDGE_CASE_DOCS[3].text),
        *EDGE_CASE_DOCS,
    ]
    assert_groups_match(spark, docs)


def test_finds_similar_pairs_missed_by_leader_comparisons(spark):
    rng = random.Random(0)
    docs = [
        Doc(doc_id, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(3, 9))))
        for doc_id in range(300)
    ]
    assert_groups_match(spark, docs, length=1, percent=65)


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    comparison_counts = []
    original_links = similarity._links

    def links_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.select("one", "other").distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(similarity, "_links", links_spy)
    docs = [
        Doc(doc_id, f"{random_text(1, 100)} variant{doc_id}") for doc_id in range(500)
    ]
    docs += [
        Doc(doc_id, f"{random_text(1, 60)} {random_text(doc_id, 60)}")
        for doc_id in range(500, 700)
    ]
    # Near-duplicate pairs just below the threshold for joining the large group, despite having almost no unique shingles.
    docs += [
        Doc(
            doc_id, f"{random_text(1, 100)} {random_text(doc_id // 2, 34)} twin{doc_id}"
        )
        for doc_id in range(700, 900)
    ]
    retained_ids = sorted(
        row["doc_id"]
        for row in collect_checked_rows(
            drop_near_duplicates(create_docs_df(spark, docs))
        )
    )
    assert retained_ids == [0, *range(500, 700), *range(700, 900, 2)]
    assert sum(comparison_counts) < 4 * (500 + 200)


def test_empty_input_returns_no_rows(spark):
    assert collect_checked_rows(drop_near_duplicates(create_docs_df(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir),
        load_statement("near_duplicate_groups"),
        sample_dir,
    )
