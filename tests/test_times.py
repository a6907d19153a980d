"""Tests for timestamp parsing, period labels and window boundaries."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import array, lit

from logweir import periods
from logweir.functions import times
from logweir.functions.folders import folder_path
from logweir.operators.windows import WindowMode, in_day_window, in_hour_window
from logweir.session import temporary_settings
from logweir.sources.feeds import HOUR_LEVELS, IIS6_LOG, relative_path
from tests.building import LOCAL_TZ, evaluate, local_time, generate_typos


def parsed_timestamp() -> Column:
    return times.parse_iso_timestamp("text")


def assert_evaluates_to(spark, expression: Column, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, expression, list(expected)))) == expected


def test_iso_parser_accepts_any_offset_and_truncates_to_milliseconds(spark):
    expected = {
        "2014-11-20T13:05:00": local_time("2014-11-20 13:05"),
        "2014-11-20T20:05:00Z": local_time("2014-11-20 13:05"),
        "2014-11-20T13:05:00.5-07:00": local_time("2014-11-20 13:05:00.500"),
        "2014-11-20T13:05:00.999999999-0700": local_time("2014-11-20 13:05:00.999"),
        "2014-11-21T01:35:00.001+05:30": local_time("2014-11-20 13:05:00.001"),
        "1969-12-31T23:59:59.9999Z": local_time("1969-12-31 16:59:59.999"),
    }
    assert_evaluates_to(spark, parsed_timestamp(), expected)


def test_iso_parser_returns_null_for_invalid_input(spark):
    malformed = [
        "13:05:00",
        "2014-11-20",
        "2014-11-20 13:05:00",
        "2014-11-20T13:05",
        "2014-11-20T13:05:00\n",
        "",
        None,
    ]
    out_of_range = [
        "2014-02-30T13:05:00",
        "0000-00-00T00:00:00",
        "2014-11-20T24:00:00",
        "2014-11-20T13:05:60Z",
    ]
    assert_evaluates_to(
        spark,
        parsed_timestamp(),
        dict.fromkeys(
            [*malformed, *out_of_range, "2014-11-20T13:05:00 UTC", "1416513900"]
        ),
    )


def test_local_timestamps_require_exact_format(spark):
    in_session_dst_gap = "2014-10-05 02:30:00"
    valid = ["2014-11-20 13:05:00", "1969-12-31 00:00:01", in_session_dst_gap]
    invalid = [
        "2014-11-20T13:05:00",
        "2014-11-20 13:05:00.1",
        " 2014-11-20 13:05:00",
        "2014-11-31 13:05:00",
        None,
    ]
    assert_evaluates_to(
        spark,
        times.parse_local_timestamp("text"),
        {t: local_time(t) for t in valid} | dict.fromkeys(invalid),
    )


def reference_parse_timestamp(text: str, pattern: str) -> datetime | None:
    try:
        parsed = (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None
    return parsed and parsed.replace(
        tzinfo=parsed.tzinfo or LOCAL_TZ, microsecond=parsed.microsecond // 1000 * 1000
    )


@pytest.mark.parametrize(
    ("parse", "shape", "examples"),
    [
        (
            times.parse_local_timestamp,
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
            ["2016-02-29 23:50:50"],
        ),
        (
            times.parse_iso_timestamp,
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-](0\d|1[0-7]):?[0-5]\d)?",
            [
                "2016-02-29T23:50:50.1234+05:30",
                "2000-12-31T00:00:00-0700",
                "2014-11-20T13:05:00Z",
            ],
        ),
    ],
    ids=["local", "iso"],
)
def test_fuzzed_timestamps_match_python_reference(spark, parse, shape, examples):
    texts = [
        text
        for example in examples
        for text in generate_typos(example, "01469 T:.+-Zz\n٣")
    ]
    assert_evaluates_to(
        spark,
        parse("text"),
        {text: reference_parse_timestamp(text, shape) for text in texts},
    )


PROCESS_TIMES = {
    "2014-11-20 13:00 -0700": local_time("2014-11-20 13:00"),
    " 2014-11-20 13:20\n": local_time("2014-11-20 13:20"),
    "2014-11-21 01:30 +0530": local_time("2014-11-20 13:00"),
}
BAD_PROCESS_TIMES = [
    None,
    "",
    "soon",
    "2014-11-20",
    "2014-11-31 13:00",
    "2014-11-20 13:00:00",
    "2014-11-20 13:00 MST",
]


def test_process_time_parsing_matches_in_python_and_spark(spark):
    assert {
        text: periods.parse_process_time(text) for text in PROCESS_TIMES
    } == PROCESS_TIMES
    assert_evaluates_to(
        spark,
        times.parse_process_timestamp("text"),
        PROCESS_TIMES | dict.fromkeys(BAD_PROCESS_TIMES),
    )


@pytest.mark.parametrize("text", BAD_PROCESS_TIMES)
def test_invalid_process_time_raises(text):
    with pytest.raises(ValueError):
        periods.parse_process_time(text)


def test_hour_range_floors_start_but_not_end():
    assert periods.hours_from(
        local_time("2014-11-20 13:40"), local_time("2014-11-20 14:01")
    ) == [
        local_time("2014-11-20 13:00"),
        local_time("2014-11-20 14:00"),
    ]
    assert (
        periods.hours_from(
            local_time("2014-11-20 13:40"), local_time("2014-11-20 13:00")
        )
        == []
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.datetimes(datetime(1900, 1, 2), datetime(2100, 1, 1)), min_size=30))
def test_labels_and_partition_paths_match_python_datetime(spark, timestamps):
    timestamps = [
        ts.replace(tzinfo=LOCAL_TZ)
        for ts in (*timestamps, datetime(2015, 1, 1, 3), datetime(2016, 3, 1))
    ]
    hour = times.hour_number(parsed_timestamp())
    expressions = (
        times.hour_label(hour),
        folder_path(hour, HOUR_LEVELS, lag_days=1),
        times.format_local(parsed_timestamp()),
    )
    assert evaluate(
        spark, array(*expressions), [ts.isoformat() for ts in timestamps]
    ) == [
        [
            f"{ts:%Y%m%d%H}",
            relative_path(IIS6_LOG.folder_for(ts)),
            f"{ts:%Y-%m-%d %H:%M:%S.%f}"[:-3],
        ]
        for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("in_window", "unit", "length"),
    [
        (in_hour_window, periods.MINUTE, periods.HOUR),
        (in_day_window, periods.HOUR, periods.DAY),
    ],
)
def test_truncated_window_starts_just_under_one_unit_early(
    spark, in_window, unit, length
):
    start = local_time("2014-11-20 13:00")
    one_ms = timedelta(milliseconds=1)
    offsets = [-unit, one_ms - unit, -one_ms, timedelta(), length - one_ms, length]
    texts = [(start + offset).isoformat() for offset in offsets]
    results_by_mode = {
        mode: evaluate(spark, in_window(parsed_timestamp(), lit(start), mode), texts)
        for mode in WindowMode
    }
    assert results_by_mode[WindowMode.TRUNCATED] == [
        False,
        True,
        True,
        True,
        True,
        False,
    ]
    assert results_by_mode[WindowMode.EXACT] == [False, False, False, True, True, False]


def test_fleet_timezone_is_configurable_as_fixed_offset_only(spark):
    with temporary_settings(spark, {periods.ZONE_SETTING: "+05:30"}):
        expected_utc = datetime(2014, 11, 20, 7, 30, tzinfo=timezone.utc)
        assert_evaluates_to(
            spark,
            times.parse_local_timestamp("text"),
            {"2014-11-20 13:00:00": expected_utc},
        )
        labels = {
            "2014-11-20T07:29:59Z": "2014112012",
            "2014-11-20T07:30:00Z": "2014112013",
        }
        assert_evaluates_to(
            spark, times.hour_label(times.hour_number(parsed_timestamp())), labels
        )
    with temporary_settings(
        spark, {periods.ZONE_SETTING: "America/Denver"}
    ), pytest.raises(ValueError):
        periods.fleet_zone()
