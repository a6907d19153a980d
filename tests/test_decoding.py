"""Test decoding raw feed rows into typed records. All malformed payloads are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array_join

from logweir.audits.queries import json_key_census, number_cast_audit
from logweir.functions.plugins import has_plugin_list, plugin_set
from logweir.operators import queries
from logweir.operators.columns import union_all
from logweir.operators.requests import normalized_requests, request_records
from logweir.operators.site_reports import flatten_plugins, plugin_entries, site_reports
from logweir.sources.feeds import (
    ACCESS_MESSAGES,
    CACHE_MESSAGES,
    SERVER_LOGS,
    SITE_MESSAGES,
)
from tests.building import event, create_df, local_time, generate_typos, count_values

NOON = "2014-11-20 12:00"


def test_maps_json_keys_to_columns(feeds):
    string_fields = {
        key: key
        for key in "prnm xid cid fqdn uip http_method dl http_ver dr ua us residual".split()
    }
    request = event(
        NOON, **string_fields, res_code="200", res_size=2**40, duration=0.00075
    )
    feeds.message(NOON, CACHE_MESSAGES, request)
    feeds.message(NOON, ACCESS_MESSAGES, [request])
    common_values = (
        "fqdn",
        "uip",
        local_time(NOON),
        "http_method",
        "dl",
        "http_ver",
        200,
        2**40,
        "dr",
    )
    assert count_values(
        normalized_requests(feeds.tables(), CACHE_MESSAGES, ACCESS_MESSAGES)
    ) == {
        ("prnm", "xid", *common_values, "ua", 0, "residual"): 1,
        ("prnm", "cid", *common_values, "us", 0, "residual"): 1,
    }


def test_invalid_value_nulls_only_its_column(feeds):
    fields = {
        "event_time_iso8601": "12:00:00",
        "xid": 42,
        "DL": "upper",
        "res_code": 2**31,
        "res_size": True,
    }
    feeds.message(NOON, CACHE_MESSAGES, fields | {"duration": "1e2"})
    columns = (
        "event_time",
        "account_id",
        "uri_request",
        "response_code",
        "response_size",
        "request_duration",
    )
    assert count_values(
        normalized_requests(feeds.tables(), CACHE_MESSAGES), *columns
    ) == {(None, "42", None, None, None, 100): 1}


def test_payload_must_be_single_valid_json_object(feeds):
    valid_json = json.dumps(event(NOON))
    malformed = [
        valid_json[:-1],
        *(
            valid_json + suffix
            for suffix in (" x", valid_json, f",{valid_json}", ",1]", ",null]", "]")
        ),
    ]
    malformed += [
        valid_json + suffix
        for suffix in (
            ",null]} junk",
            ',"x":null}} junk',
            ',"value":{}',
            '},"x":{"y":1',
        )
    ]
    other_invalid = [
        None,
        "",
        "null",
        "17",
        "oops",
        "{'dl': 'x'}",
        '{"res_size": NaN}',
        f"[{valid_json}]",
    ]
    for payload in [*malformed, *other_invalid, f" \n{valid_json}\t", "{}"]:
        feeds.message(NOON, CACHE_MESSAGES, payload)
    assert count_values(
        request_records([CACHE_MESSAGES], feeds.tables().read), "fault"
    ) == {
        "bad_payload": len(malformed) + len(other_invalid),
        None: 1,
        "missing_time": 1,
    }


def test_rejects_invalid_elements_individually_and_truncated_batches_entirely(feeds):
    first = event(NOON, dl="first", res_size="7")
    second = event(NOON, dl="second", res_size=8.9)
    for payload in (
        [first, "stray", None, [first], second],
        second,
        [],
        json.dumps([first, second])[:-5],
    ):
        feeds.message(NOON, ACCESS_MESSAGES, payload)
    records_df = request_records([ACCESS_MESSAGES], feeds.tables().read)
    assert count_values(
        records_df,
        "message_id",
        "element_index",
        "fault",
        "uri_request",
        "response_size",
    ) == Counter(
        [
            (1, 0, None, "first", 7),
            *((1, index, "bad_element", None, None) for index in (1, 2, 3)),
            (1, 4, None, "second", 8),
            (2, 0, None, "second", 8),
            (3, None, "empty_batch", None, None),
            (4, None, "bad_payload", None, None),
        ]
    )


def random_numbers(count: int) -> list[str]:
    """Return JSON numbers a double cannot represent, then random ones with many digits, fractions and exponents."""
    rng = Random(5)

    def generate_number() -> str:
        fraction = rng.choice(["", f".{rng.randrange(10**20)}", "." + "9" * 40])
        exponent = rng.choice(["", f"e{rng.randint(-3, 3)}", "E+1"])
        return f"{rng.choice(['', '-'])}{rng.randrange(10 ** rng.randint(1, 19))}{fraction}{exponent}"

    return [
        "9007199254740993e0",
        "9.223372036854775807e18",
        "1e999",
        *(generate_number() for _ in range(count)),
    ]


def test_quoted_and_unquoted_numbers_parse_identically(spark, feeds):
    numbers = random_numbers(300)
    for number in numbers:
        feeds.message(
            NOON,
            CACHE_MESSAGES,
            f'{{"dl":"{number}","res_size" : {number},"duration":"{number}"}}',
        )
    integers = {number: int(Decimal(number)) for number in numbers}
    expected = {
        (number, *[value if -(2**63) <= value < 2**63 else None] * 2)
        for number, value in integers.items()
    }
    requests_df = queries.normalize_cache_json(spark, feeds.write_tables())
    assert (
        set(
            count_values(
                requests_df, "uri_request", "response_size", "request_duration"
            )
        )
        == expected
    )

    outcomes = count_values(
        number_cast_audit(spark, feeds.write_tables()),
        "json_key",
        "outcome",
        "occurrences",
    )
    unquoted, quoted = (
        {row[1:] for row in outcomes if row[0] == key}
        for key in ("res_size", "duration")
    )
    assert unquoted == quoted


def test_invalid_element_does_not_affect_other_batch_elements(spark, feeds):
    values = [
        *random_numbers(30)[3:],
        "1.0",
        "1" * 40,
        "true",
        '{"a":1,"a":2}',
        "[1, 2]",
        r'"\u00e9\"res_size\":1.5"',
    ]
    events = [
        f'{{"http_ver":{value},"cid":{value},"res_size":{value},"x":1,"x":2}}'
        for value in values
    ]
    invalid_elements = ["7", "null", '""', "[{}]", json.dumps(events[0]), r'"\u007b}"']
    for elements in (
        events,
        *([*events[:9], invalid, *events[9:]] for invalid in invalid_elements),
    ):
        feeds.message(NOON, ACCESS_MESSAGES, f" [{','.join(elements)}]")
    for event_json in events:
        feeds.message(NOON, ACCESS_MESSAGES, event_json)
    row_counts = count_values(
        queries.normalize_access_json(spark, feeds.write_tables())
    )
    assert list(row_counts.values()) == [len(invalid_elements) + 2] * len(events)


def test_duplicate_json_key_keeps_event_and_uses_last_value(spark, feeds):
    time_field = json.dumps(event(NOON))[1:-1]
    feeds.message(
        NOON, CACHE_MESSAGES, '{"dl":"first","res_code":{"a":1,"a":2},"dl":7}'
    )
    feeds.message(
        NOON,
        SITE_MESSAGES,
        f'{{{time_field},"plugins":{{"0":"a","1":{{"pname":"c","pname":"d"}},"0":"b"}}}}',
    )
    data_dir = feeds.write_tables()
    assert count_values(
        queries.normalize_cache_json(spark, data_dir), "uri_request", "response_code"
    ) == {("7", None): 1}
    assert count_values(
        queries.flatten_site_plugins(spark, data_dir), "plugin_key", "pname"
    ) == {("0", "b"): 1, ("1", "d"): 1}
    assert count_values(
        json_key_census(spark, data_dir).filter("json_key = 'dl'"), "value_type"
    ) == {"number": 1}


def test_json_encoded_string_is_not_parsed_as_plugin_list(feeds):
    feeds.report(NOON, plugins=json.dumps({"0": "seo"}))
    feeds.report(
        NOON,
        plugins=[
            json.dumps({"0": "seo"}),
            {"1": '{"pname":"x"}', "2": "1.5", "3": 1.5, "4": "true"},
        ],
    )
    entries_df = plugin_entries(site_reports(feeds.tables().read(SITE_MESSAGES)))
    assert sorted(count_values(entries_df, "plugin_key", "pname")) == list(
        zip("1234", ['{"pname":"x"}', "1.5", None, "true"])
    )


def test_distinguishes_empty_plugin_list_from_plain_or_escaped_string(feeds):
    expected = {
        "[]": True,
        "{}": True,
        '["[]"]': True,
        '"[]"': False,
        '"{}"': False,
        r'"\u005b]"': False,
        "7": False,
    }
    for plugins in expected:
        feeds.message(
            NOON, SITE_MESSAGES, f'{json.dumps(event(NOON))[:-1]},"plugins":{plugins}}}'
        )
    actual = count_values(
        site_reports(feeds.tables().read(SITE_MESSAGES)),
        "message_id",
        has_plugin_list("plugins"),
    )
    assert [is_list for _, is_list in sorted(actual)] == list(expected.values())


def malformed_payloads() -> list[str]:
    """Return every substring of a batch, plus single-character mutations of the batch and of a single event."""
    batch = '[{"dl":"a","x":[1,{}]},"",{"res_size":-1.5e1},[{}],{"dl":"b"},{"dl":"c"}]'
    substrings = [
        batch[start:end] for start, end in combinations(range(len(batch) + 1), 2)
    ]
    event_json = '{"res_size":[10],"dl":"a"} '
    punctuation = '{}[]",:0\\\n'
    return [
        *substrings,
        *generate_typos(batch, punctuation),
        *generate_typos(event_json, punctuation),
    ]


def reference_parse_elements(payload: str, batched: bool) -> list[bool] | None:
    """Return whether each payload element is a JSON object, or ``None`` if the entire payload is invalid."""
    try:
        value = json.loads(payload)
    except json.JSONDecodeError:
        return None
    if batched and isinstance(value, list):
        return [isinstance(element, dict) for element in value]
    return [True] if isinstance(value, dict) else None


@pytest.mark.parametrize(
    "feed", [ACCESS_MESSAGES, CACHE_MESSAGES], ids=lambda feed: feed.name
)
def test_malformed_payload_validation_matches_strict_parser(feeds, feed):
    payloads = malformed_payloads()
    for payload in payloads:
        feeds.message(NOON, feed, payload)
    records_df = request_records([feed], feeds.tables().read)
    elements_by_message = {}
    for message_id, _, fault in sorted(
        count_values(records_df, "message_id", "element_index", "fault")
    ):
        elements = elements_by_message.setdefault(
            message_id, None if fault == "bad_payload" else []
        )
        if fault in ("missing_time", "bad_element"):
            elements.append(fault == "missing_time")
    actual = zip(payloads, elements_by_message.values(), strict=True)
    assert [
        payload
        for payload, elements in actual
        if elements != reference_parse_elements(payload, feed.batched)
    ] == []


def test_feed_supports_custom_key_mapping(feeds):
    feeds.message(NOON, ACCESS_MESSAGES, [event(NOON, ua="switched")])
    remapped_feed = replace(
        ACCESS_MESSAGES, keys={**ACCESS_MESSAGES.keys, "user_agent": "ua"}
    )
    assert count_values(
        normalized_requests(feeds.tables(), ACCESS_MESSAGES, remapped_feed),
        "user_agent",
    ) == {
        None: 1,
        "switched": 1,
    }


def test_server_logs_use_feed_specific_product_and_url_format(feeds):
    for feed in SERVER_LOGS:
        feeds.log(
            NOON,
            feed,
            site_name="site",
            server_name="server",
            uri_stem="/stem",
            uri_query="?q",
        )
        feeds.log(
            NOON,
            feed,
            site_name="site",
            server_name="server",
            uri_stem="/stem",
            uri_query=None,
        )
    requests_df = normalized_requests(feeds.tables(), *SERVER_LOGS)
    assert set(
        count_values(
            requests_df.filter("uri_request IS NOT NULL"), "product", "uri_request"
        )
    ) == {
        ("2gh-linux", "http:///stem?q"),
        ("4gh-linux", "http:///stem?q"),
        ("2gh-windows", "/stem?q"),
        ("4gh-windows", "http://site/stem?q"),
    }
    assert count_values(
        requests_df, "hostname", "response_size", "request_duration", "additional"
    ) == {("server", 100, None, None): 8}


def test_union_all_matches_columns_by_name_and_keeps_duplicates(spark):
    left_df = create_df(spark, [(1, "x")] * 2, "a int, b string")
    right_df = create_df(spark, [("y",)], "b string")
    assert count_values(union_all([left_df, right_df])) == {(1, "x"): 2, (None, "y"): 1}


def test_parses_all_plugin_list_formats(feeds):
    entry = {"k": {"pnum": 1, "pname": "seo"}}
    plugin_formats = {
        "array": [
            entry,
            None,
            {"j": {"pnum": "2", "PNAME": "upper"}},
            {"i": {"pname": "seo"}},
        ],
        "object": entry,
        "slots": {"0": "zip", "2": 7, "3": False},
        "names": ["seo", "zip"],
        "empty object": {},
        "empty array": [],
        "null": None,
    }
    for url, plugins in plugin_formats.items():
        feeds.report(NOON, url=url, plugins=plugins)
    feeds.report(NOON, url="absent")
    reports_df = site_reports(feeds.tables().read(SITE_MESSAGES))

    assert count_values(
        flatten_plugins(reports_df), "url", "array_size(map_keys(plugins_map))"
    ) == {
        ("array", 1): 3,
        ("array", None): 1,
        ("object", 1): 1,
        ("slots", 3): 1,
        ("names", None): 2,
        ("empty object", 0): 1,
        ("null", None): 1,
        ("absent", None): 1,
    }
    assert (
        count_values(flatten_plugins(reports_df, keep_empty=True), "url")["empty array"]
        == 1
    )
    assert set(
        count_values(
            plugin_entries(reports_df),
            "url",
            "element_index",
            "plugin_key",
            "pnum",
            "pname",
        )
    ) == {
        ("array", 0, "k", "1", "seo"),
        ("array", 2, "j", "2", None),
        ("array", 3, "i", None, "seo"),
        ("object", 0, "k", "1", "seo"),
        ("slots", 0, "0", "0", "zip"),
        ("slots", 0, "2", "2", "7"),
        ("slots", 0, "3", None, None),
    }
    assert count_values(reports_df, array_join(plugin_set("plugins"), ",")) == {
        "seo": 2,
        "7,zip": 1,
        "": 5,
    }
