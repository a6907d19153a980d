"""Tests for the corpus pipeline, with a synthetic case for each stage. The toxic word is made up."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from logweir.scratch import materialize_as_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    random_text,
    collect_checked_rows,
)

QUESTION = random_text(7000, 20)
CLEAN_DOCS = [Doc(i, random_text(i, 60), source=f"site{i % 12}") for i in range(120)]
TOXIC_DOCS = [Doc(i, f"{random_text(i, 60)} blorf") for i in range(200, 230)]
DOCS = [
    *(doc._replace(text=f"{doc.text}\nAll rights reserved") for doc in CLEAN_DOCS),
    *TOXIC_DOCS,
    Doc(300, "All rights reserved\n"),
    Doc(400, CLEAN_DOCS[0].text),
    Doc(401, f"{CLEAN_DOCS[1].text.upper()} more"),
    Doc(500, f"{random_text(500, 60)} {QUESTION}"),
    Doc(501, f"{random_text(501, 600)} {QUESTION}"),
    *EDGE_CASE_DOCS,
]


@pytest.fixture
def folder(tmp_path):
    labelled_docs = [*CLEAN_DOCS[:100], *TOXIC_DOCS[:20]]
    labels = {
        "doc_id": [doc.doc_id for doc in labelled_docs],
        "toxic": [int(doc in TOXIC_DOCS) for doc in labelled_docs],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs_df = create_docs_df(
        spark, DOCS, ["toxic", "component_id", "n_words"]
    ).withColumn("n_chars", length("text"))
    remaining_ids = {doc.doc_id for doc in DOCS}
    expected_dtypes = docs_df.dtypes
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [set(range(200, 230)), {300}, {400, 401}, {500}]
    ):
        docs_df, remaining_ids = (
            materialize_as_table(stage(spark, docs_df, folder)),
            remaining_ids - removed_ids,
        )
        assert (
            docs_df.dtypes == expected_dtypes
            and {row["doc_id"] for row in collect_checked_rows(docs_df)}
            == remaining_ids
        )

    rows = collect_checked_rows(docs_df)
    assert {row["text"] for row in rows} == {
        doc.text for doc in (*CLEAN_DOCS, *EDGE_CASE_DOCS)
    } | {f"{random_text(501, 600)} "}
    assert all(
        row["toxic"] == "mine" and (row["n_chars"] or 0) == len(row["text"] or "")
        for row in rows
    )
    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, folder).collect()
    assert {row.doc_id for row in mixed_rows} >= set(range(120))


def test_empty_corpus_produces_empty_mix(spark, folder):
    create_docs_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
