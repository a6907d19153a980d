"""Tests for number and URL parsing, IP address masking and SQL literal quoting."""

from __future__ import annotations

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, struct

from logweir.functions import urls
from logweir.functions.http import mask_address
from logweir.functions.numbers import has_fraction, truncate_to_integer
from logweir.sinks.ddl import quoted
from tests.building import evaluate, generate_typos

NUMBER_TEXT = st.from_regex(
    r"[+-]?([0-9]{1,21}(\.[0-9]{0,25})?|\.[0-9]{1,5})([eE][+-]?[0-9]{1,2})?",
    fullmatch=True,
)
NUMERIC_EDGE_CASES = [
    "0.99999999999999999999999",
    "9007199254740993.5",
    "-0.5",
    "2147483647.9",
    "2147483648",
    "-2147483648.9",
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(NUMBER_TEXT, min_size=40))
def test_numbers_truncate_toward_zero_without_precision_loss(spark, texts):
    texts = [*texts, *NUMERIC_EDGE_CASES, str(2**63 - 1), str(2**63), str(-(2**63))]
    integers = [int(Decimal(text)) for text in texts]
    for data_type, limit in (("int", 2**31), ("bigint", 2**63)):
        expected = [n if -limit <= n < limit else None for n in integers]
        assert (
            evaluate(spark, truncate_to_integer("text", data_type), texts) == expected
        )
    assert evaluate(spark, has_fraction("text"), texts) == [
        Decimal(text) != n for text, n in zip(texts, integers)
    ]


def test_invalid_numbers_parse_to_null(spark):
    invalid = [
        None,
        "",
        "-",
        ".",
        "1,024",
        "12ms",
        "0x10",
        "1e",
        "NaN",
        "Infinity",
        "true",
        "1d",
        "١٢",
        "1e999999999999",
    ]
    assert evaluate(spark, truncate_to_integer("text", "bigint"), invalid) == [
        None
    ] * len(invalid)


def test_urls_are_split_without_trimming_or_decoding(spark):
    expected = {
        "HTTPS://Www.A.example:8080/P%20q?x=1?y#top": [
            "www.a.example",
            "/P%20q",
            "x=1?y",
        ],
        "http://a.example": ["a.example", "/", None],
        "http://a.example?": ["a.example", "/", ""],
        "http://a.example#a?b": ["a.example", "/", None],
        "http://:80/a": [None, "/a", None],
        " http://a.example/": [None, " http://a.example/", None],
        "/bare\npath?q\n": [None, "/bare\npath", "q\n"],
        "": [None, "/", None],
        None: [None, None, None],
    }
    parts = array(urls.url_site("text"), urls.url_path("text"), urls.url_query("text"))
    assert evaluate(spark, parts, list(expected)) == list(expected.values())


def split_by_python(url: str) -> list:
    scheme, separator, remainder = url.partition("://")
    has_scheme = bool(separator) and scheme.lower() in ("http", "https")
    authority = re.split("[/?#]", remainder)[0] if has_scheme else ""
    path, query_sep, query = (
        (remainder[len(authority) :] if has_scheme else url)
        .partition("#")[0]
        .partition("?")
    )
    site = authority.partition(":")[0].lower()
    is_asset = path.lower().endswith(
        tuple(f".{extension}" for extension in urls.ASSET_EXTENSIONS)
    )
    return [
        site or None,
        path or "/",
        query if query_sep else None,
        bool(site),
        bool(site) and not is_asset,
    ]


def test_fuzzed_urls_match_python_reference(spark):
    examples = (
        "https://a.js:80/b.Css?c.png#d.gif",
        "http://a.js",
        "http://a/b?c.js",
        "/b.woff",
    )
    texts = [
        text for example in examples for text in generate_typos(example, "/?#:.S\n😀")
    ]
    parts = [
        func("text")
        for func in (
            urls.url_site,
            urls.url_path,
            urls.url_query,
            urls.has_site,
            urls.is_page,
        )
    ]
    assert [
        list(row.values()) for row in evaluate(spark, struct(*parts), texts)
    ] == list(map(split_by_python, texts))


def test_masking_zeroes_last_ipv4_octet_and_nulls_other_input(spark):
    addresses = [
        "192.0.2.17",
        "192.0.2.0",
        "192.0.2.17\n",
        "192.0.2.1, 192.0.2.2",
        "2001:db8::1",
        "-",
        None,
    ]
    assert evaluate(spark, mask_address("text"), addresses) == [
        "192.0.2.0",
        "192.0.2.0",
        *[None] * 5,
    ]


def test_quoted_strings_round_trip_through_sql(spark):
    texts = [
        "",
        "it's",
        "back\\slash\\",
        "\\u0041",
        "') OR true --",
        "line\nbreak",
        "${spark.app.name}",
        "😀",
    ]
    assert list(spark.sql(f"SELECT {', '.join(map(quoted, texts))}").first()) == texts
