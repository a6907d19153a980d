"""Tests for removing boilerplate lines shared by many sites."""

from __future__ import annotations

from pyspark.sql.functions import (
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    sequence,
)

from logweir.duckdb_sql import load_statement
from logweir.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from logweir.llm.queries import texts_without_boilerplate
from logweir.scratch import materialize_as_table
from tests.comparing import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_DOCS, Doc, create_docs_df, collect_checked_rows


def test_removes_lines_by_distinct_site_count(spark):
    docs = [
        Doc(1, "notice\nown\n\ntwo sites\nnotice\n", source="a"),
        Doc(2, "  notice\r\n \ntwo sites", source="b"),
        Doc(3, "notice", source="c"),
        Doc(4, "two sites\n\nnotice\nNotice", source=None),
        *[Doc(5, "two sites\n\n", source="a")] * 5,
        *EDGE_CASE_DOCS,
    ]
    rows = collect_checked_rows(
        remove_boilerplate(create_docs_df(spark, docs, ["n_lines"]), min_sites=3)
    )
    actual = {
        row["doc_id"]: (row["text"], row["n_lines"], row["n_removed_lines"])
        for row in rows
    }
    assert [actual[doc_id] for doc_id in (1, 2, 3, 4, 5, 9001, 9002)] == [
        ("own\n\ntwo sites\n", 6, 2),
        (" \ntwo sites", 3, 1),
        ("", 1, 1),
        ("two sites\n\nNotice", 4, 1),
        ("two sites\n\n", 3, 0),
        (None, 0, 0),
        ("", 1, 0),
    ]
    assert len(rows) == len(docs) and {row["text"] for row in rows} >= {
        doc.text for doc in EDGE_CASE_DOCS
    }


def test_removes_shared_notice_but_keeps_widely_duplicated_text(spark):
    duplicates = [
        Doc(i, "a story\nits end" + " \n" * (i % 6), source=f"site{i}")
        for i in range(12)
    ]
    pages = [Doc(20 + i, f"page {i}\nnotice", source=f"site{i}") for i in range(4)]
    mirrored_pages = [
        page._replace(doc_id=page.doc_id + 10, source="mirror") for page in pages
    ]
    null_source_docs = [
        Doc(40 + i, f"a story\nquoted {i}", source=None) for i in range(4)
    ]
    rows = collect_checked_rows(
        remove_boilerplate(
            create_docs_df(
                spark, [*duplicates, *pages, *mirrored_pages, *null_source_docs]
            )
        )
    )
    expected = {
        doc.doc_id: doc.text.removesuffix("\nnotice")
        for doc in (*duplicates, *pages, *mirrored_pages, *null_source_docs)
    }
    assert {row["doc_id"]: row["text"] for row in rows} == expected


def test_exact_counts_correct_hll_estimation_errors(spark):
    lines = spark.range(1, 900).select(col("id").alias("line"))
    occurrences = lines.withColumn(
        "site", explode(sequence(col("line") * 1000 + 1, col("line") * 1001))
    )
    approx_counts = occurrences.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", 7)).alias("sites")
    )
    assert not approx_counts.filter("(sites >= 300) != (line >= 300)").isEmpty()
    boilerplate_lines = find_boilerplate_lines(
        occurrences, 300, 7, materialize_as_table
    )
    assert sorted(line for (line,) in boilerplate_lines.collect()) == list(
        range(300, 900)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_checked_rows(remove_boilerplate(create_docs_df(spark, []))) == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        texts_without_boilerplate(spark, sample_dir),
        load_statement("texts_without_boilerplate"),
        sample_dir,
    )
