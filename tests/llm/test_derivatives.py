"""Tests for WARC files and their derivatives. All records are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import time

import pytest

from logweir.llm.derivatives import derive_records, write_derivatives
from logweir.llm.responses import read_response
from logweir.llm.warc import read_records, write_records

HTML_CONTENT_TYPE = "Content-Type: text/html"
HTML_PAGE = (
    "<!DOCTYPE html><title>Café &amp; more</title><style>p{}</style><SCRIPT>var t='</p>';</SCRIPT><!-- <p>ad -->"
    "<h1>Head</h1><p>One <b>bo</b>ld\n word<br>1 < 2 <a class=x href='/a?b=1&amp;c=2'>next page</a>"
).encode()
EXPECTED_TEXT = "Café & more\nHead\nOne bold word\n1 < 2 next page"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(block, *headers):
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(name, body, *http_headers, kind="response"):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    warc_headers = (
        f"WARC-Record-ID: <urn:{name}>",
        "WARC-Date: 2020-02-02T02:02:02Z",
        f"warc-target-uri: http://{name}/",
    )
    return record(
        block, f"WARC-Type: {kind}", *warc_headers, f"WARC-Payload-Digest: {sha1(body)}"
    )


def parse_warc_records(data):
    """Yield each record's headers and content block, using only Content-Length to find record boundaries."""
    while data:
        raw_headers, _, data = data.partition(b"\r\n\r\n")
        headers = dict(
            line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
        )
        length = int(headers["Content-Length"])
        assert (
            raw_headers.startswith(b"WARC/1.")
            and data[length : length + 4] == b"\r\n\r\n"
        )
        yield headers, data[:length]
        data = data[length + 4 :]


def table(spark, records):
    return spark.createDataFrame(
        [(raw_record, "mine", 7) for raw_record in records],
        "record binary, text string, status int",
    )


def test_derivatives_reference_source_response_and_preserve_headers(spark):
    source = make_response_record(
        "one", HTML_PAGE, HTML_CONTENT_TYPE, "Set-Cookie: a", "Set-Cookie: b,\r\n\tc"
    )
    conversion, metadata = sorted(derive_records(table(spark, [source])).collect())
    [(text_headers, text)], [(json_headers, envelope)] = parse_warc_records(
        conversion.record
    ), parse_warc_records(metadata.record)
    for row, headers, block in (
        (conversion, text_headers, text),
        (metadata, json_headers, envelope),
    ):
        assert (
            headers["WARC-Type"] == row.warc_type
            and headers["WARC-Record-ID"] == row.record_id
        )
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:one>"
        assert (headers["WARC-Target-URI"], headers["WARC-Date"]) == (
            "http://one/",
            "2020-02-02T02:02:02Z",
        )
        assert (
            headers["WARC-Source-Payload-Digest"],
            headers["WARC-Block-Digest"],
        ) == (sha1(HTML_PAGE), sha1(block))
    assert (
        text_headers["WARC-Metadata-Record-ID"]
        == metadata.record_id
        != conversion.record_id
    )
    assert text.decode() == EXPECTED_TEXT

    envelope = json.loads(envelope)
    assert [tuple(header.values()) for header in envelope["warc_headers"]] == list(
        next(parse_warc_records(source))[0].items()
    )
    assert [header["value"] for header in envelope["http"]["headers"]] == [
        "text/html",
        "a",
        "b, c",
    ]
    assert envelope["html"] == {
        "title": "Café & more",
        "links": [{"url": "/a?b=1&c=2", "text": "next page"}],
    }


def test_handles_malformed_and_edge_case_records(spark):
    records = [
        None,
        b"",
        b"\xff junk",
        make_response_record("cut", HTML_PAGE, HTML_CONTENT_TYPE)[:-20],
        make_response_record("altered", HTML_PAGE, HTML_CONTENT_TYPE).replace(
            b"Head", b"Hand"
        ),
        record(
            b"x",
            "WARC-Type: response",
            "WARC-Record-ID: <urn:block>",
            f"WARC-Block-Digest: {sha1(b'y')}",
        ),
        record(b"dns answer", "WARC-Type: response", "WARC-Record-ID: <urn:dns>"),
        make_response_record(
            "packed", b"no gzip", HTML_CONTENT_TYPE, "Content-Encoding: gzip"
        ),
        make_response_record("image", b"\x89PNG\x00", "Content-Type: image/png"),
        make_response_record("request", b"", kind="request"),
        make_response_record("empty", b"", HTML_CONTENT_TYPE),
        *[make_response_record("long", HTML_PAGE * 5000, HTML_CONTENT_TYPE)] * 2,
    ]
    rows = derive_records(table(spark, records)).collect()
    assert sorted(
        (row.refers_to or "", row.problem or "")
        for row in rows
        if row.warc_type == "metadata"
    ) == [
        *[("", "no WARC record")] * 3,
        ("<urn:altered>", "wrong payload digest"),
        ("<urn:block>", "wrong block digest"),
        ("<urn:cut>", "cut off"),
        ("<urn:dns>", "no HTTP response"),
        ("<urn:empty>", ""),
        ("<urn:image>", ""),
        *[("<urn:long>", "")] * 2,
        ("<urn:packed>", "undecodable payload"),
    ]
    texts = sorted(
        next(parse_warc_records(row.record))[1].decode()
        for row in rows
        if row.warc_type == "conversion"
    )
    assert texts == ["", *["\n".join([EXPECTED_TEXT] * 5000)] * 2]
    assert derive_records(table(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "body, headers",
    [
        ("<p>café".encode("latin-1"), [f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"]),
        ("<meta charset='cp1252'><p>café".encode("cp1252"), []),
        ("café".encode(), ["Content-Type: text/plain; charset=unheard-of"]),
        (
            gzip.compress("<p>café".encode(), mtime=0),
            [HTML_CONTENT_TYPE, "Content-Encoding: gzip"],
        ),
        (
            b"4;x\r\n<p>c\r\n4\r\naf\xc3\xa9\r\n0\r\n\r\n",
            [HTML_CONTENT_TYPE, "Transfer-Encoding: chunked"],
        ),
        ("café<script>never closed".encode(), [HTML_CONTENT_TYPE]),
    ],
    ids=[
        "header charset",
        "meta charset",
        "unknown charset",
        "gzip",
        "chunks",
        "open script",
    ],
)
def test_decodes_payloads(body, headers):
    assert read_response(make_response_record("one", body, *headers)).text == "café"


@pytest.mark.parametrize("unit", [b"<a ", b"<", b"<!--", b"<title", b"<a href='", b" "])
def test_parses_unclosed_markup_in_linear_time(unit):
    start = time.process_time()
    read_response(
        make_response_record("one", b"<a" + unit * 100_000, HTML_CONTENT_TYPE)
    )
    assert time.process_time() - start < 5


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_write_read_round_trip_preserves_records(spark, tmp_path, compression):
    nested_record = make_response_record(
        "quote",
        b"\r\n\r\n" + make_response_record("inner", HTML_PAGE) * 2 + b"\nWARC/1.",
    )
    records = [
        nested_record,
        make_response_record("bytes", bytes(range(256)) * 900),
        record(b""),
        make_response_record("one", HTML_PAGE),
        nested_record,
    ]
    write_records(
        table(spark, [*records, None]).coalesce(2), str(tmp_path / "out"), compression
    )
    assert sorted(
        row.record for row in read_records(spark, str(tmp_path / "out")).collect()
    ) == sorted(records)


def test_writes_metadata_and_conversion_files_from_gzipped_archive(spark, tmp_path):
    (tmp_path / "in.warc.gz").write_bytes(
        b"".join(
            gzip.compress(make_response_record(name, HTML_PAGE, HTML_CONTENT_TYPE))
            for name in "abc"
        )
    )
    write_derivatives(read_records(spark, str(tmp_path / "in.warc.gz")), str(tmp_path))
    for kind in ("metadata", "conversion"):
        output_bytes = b"".join(
            gzip.decompress(path.read_bytes())
            for path in (tmp_path / kind).glob("*.gz")
        )
        actual = sorted(
            (headers["WARC-Type"], headers["WARC-Refers-To"])
            for headers, _ in parse_warc_records(output_bytes)
        )
        assert actual == [(kind, f"<urn:{name}>") for name in "abc"]
