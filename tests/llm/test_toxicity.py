"""Tests for ordinal regression on simulated data and toxicity scoring on held-out texts. The toxic words are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logweir.llm.ordinal import SparseColumns, fit_ordinal
from logweir.llm.queries import score_toxicity_from_flags, read_table
from logweir.llm.toxicity import (
    fit_severity_model,
    collect_training_examples,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    random_text,
    collect_checked_rows,
    load_sample_labels,
)

TOXIC_TEXT_BY_GRADE = ["", "Blorf!", "blorf, SNARG", "snarg (grizzle)"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((12, 20_000)) < 0.2
    weights = np.array([2.0, -1.0, 3.0] + [0.0] * 9)
    thresholds = np.array([0.0, 1.5, 3.5])
    levels = np.searchsorted(
        thresholds, weights @ feature_matrix + rng.logistic(size=20_000)
    )
    features, rows = np.nonzero(feature_matrix)
    fitted = fit_ordinal(
        SparseColumns(
            rows, np.ones(len(rows)), np.searchsorted(features, np.arange(13))
        ),
        levels,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.12) and fitted[1] == pytest.approx(
        thresholds, abs=0.12
    )


def test_predicts_held_out_grades_regardless_of_text_length(spark):
    grades = random.Random(0).choices(range(4), [5, 1, 1, 1], k=600)
    docs = [
        Doc(i, f"{random_text(i, 30)} {TOXIC_TEXT_BY_GRADE[grade]}")
        for i, grade in enumerate(grades)
    ]
    labels_df = create_labels_df(
        spark,
        [
            *enumerate(grades),
            (0, None),
            (None, 3),
            (777_777, 3),
            (9001, 0),
            (9006, 0),
            (9006, 0),
        ],
    )
    examples = collect_training_examples(
        create_docs_df(spark, [*docs, *EDGE_CASE_DOCS], ["grade"]),
        labels_df,
        "toxic",
        max_examples=500,
    )
    assert len(examples.grades) == 500

    held_out = [
        Doc(grade, f"{random_text(1000 + grade, 50_000)} {toxic_text}")
        for grade, toxic_text in enumerate(TOXIC_TEXT_BY_GRADE)
    ]
    rows = collect_checked_rows(
        score_toxicity(
            create_docs_df(spark, [*held_out, *EDGE_CASE_DOCS], ["grade", "toxic"]),
            fit_severity_model(examples),
        )
    )
    assert len(rows) == len(held_out) + len(EDGE_CASE_DOCS)
    for row in rows:
        grade = row["doc_id"] if row["doc_id"] in range(4) else 0
        assert (row["grade"], row["toxic"]) == (grade, grade > 0)
        assert row["expected_severity"] == pytest.approx(grade, abs=0.2)


@pytest.mark.parametrize(
    "marks, grade", [([], 0), ([(9001, 0), (9005, 0)], 0), ([(9005, 1)], 1)]
)
def test_single_class_or_empty_labels_predict_constant_grade(spark, marks, grade):
    rows = collect_checked_rows(
        score_toxicity_from_flags(
            create_docs_df(spark, EDGE_CASE_DOCS), create_labels_df(spark, marks)
        )
    )
    assert {(row["grade"], row["expected_severity"]) for row in rows} == {
        (grade, grade)
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_checked_rows(
            score_toxicity_from_flags(
                create_docs_df(spark, []), create_labels_df(spark, [(1, 1)])
            )
        )
        == []
    )


def test_graded_model_from_binary_labels_generalizes_to_held_out_samples(
    spark, samples
):
    data_dir = str(samples / "sf0.1")
    train_labels_df = read_table(spark, data_dir, "labels").filter("doc_id % 2 = 0")
    predictions = (
        score_toxicity_from_flags(
            read_table(spark, data_dir, "documents"), train_labels_df
        )
        .select("doc_id", "toxic", "grade")
        .collect()
    )
    held_out_labels = {
        doc_id: label
        for doc_id, label in load_sample_labels(data_dir, "toxic").items()
        if doc_id % 2
    }
    flagged_labels = [
        held_out_labels[row.doc_id]
        for row in predictions
        if row.toxic and row.doc_id in held_out_labels
    ]
    assert sum(flagged_labels) > 0.97 * len(flagged_labels) and sum(
        flagged_labels
    ) > 0.9 * sum(held_out_labels.values())
    assert {row.grade for row in predictions} == {0, 1, 2, 3}
