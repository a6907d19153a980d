"""Tests for running corpus jobs from the command line. The WARC record is synthetic."""

from __future__ import annotations

from logweir.llm.__main__ import main
from logweir.llm.warc import read_records
from tests.llm.corpora import Doc, create_docs_df


def test_table_job_writes_parquet(spark, tmp_path):
    create_docs_df(spark, [Doc(1, "some words", "en")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["language-predictions", str(tmp_path), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").select(
        "doc_id", "lang_pred"
    ).collect() == [(1, "en")]


def test_derivatives_job_writes_warc_files(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\n\r\n<p>Hello"
    header = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d" % len(block)
    (tmp_path / "in.warc").write_bytes(b"\r\n\r\n".join([header, block, b""]))
    main(["warc-derivatives", f"{tmp_path}/in.warc", f"{tmp_path}/out"])
    assert (
        read_records(spark, f"{tmp_path}/out/conversion")
        .first()
        .record.endswith(b"\r\n\r\nHello\r\n\r\n")
    )
