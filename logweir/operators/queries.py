"""Queries that run each load step in isolation over a full directory of feeds.

Use them to inspect a step's output on real data when debugging an incorrect column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, isnotnull, lit, map_keys

from logweir.functions import times
from logweir.functions.folders import folder_partition_values
from logweir.functions.json import json_type
from logweir.inputs import InputSource, get_feed_source, read_input_site_reports
from logweir.operators import decode, site_reports, windows
from logweir.operators.columns import union_all
from logweir.operators.requests import (
    log_records,
    normalized_requests,
    request_records,
    request_uri,
)
from logweir.operators.windows import WindowMode
from logweir.periods import HOUR, MINUTE
from logweir.schemas import REQUEST_SCHEMA, REQUEST_COLUMNS, SITE_REPORT_COLUMNS, TEXT
from logweir.sources import feeds
from logweir.sources.feeds import (
    ACCESS_MESSAGES,
    CACHE_MESSAGES,
    HOUR_LEVELS,
    REQUEST_MESSAGES,
    SERVER_LOGS,
    Feed,
)

_TEXT_COLUMNS = [field.name for field in REQUEST_SCHEMA if field.dataType == TEXT]
_NUMBER_COLUMNS = ("response_code", "response_size", "request_duration")
_EVENT_ID = ("feed", "message_id", "element_index")


def _read_events(
    spark: SparkSession, data: InputSource, chosen: Sequence[Feed], *columns: str
) -> DataFrame:
    return request_records(chosen, get_feed_source(spark, data).read, columns).filter(
        decode.is_event()
    )


def _read_timed_events(
    spark: SparkSession, data: InputSource, chosen: Sequence[Feed] = feeds.REQUEST_FEEDS
) -> DataFrame:
    return _read_events(spark, data, chosen).filter("event_time IS NOT NULL")


def _reports_by_folder_day(spark: SparkSession, data: InputSource) -> DataFrame:
    records = site_reports.site_records(
        get_feed_source(spark, data).read(feeds.SITE_MESSAGES)
    )
    return windows.with_load_day(records.filter("event_time IS NOT NULL"))


def _read_access_batches(spark: SparkSession, data: InputSource) -> DataFrame:
    messages = get_feed_source(spark, data).read(ACCESS_MESSAGES)
    return decode.decode_batches(
        messages, decode.event_schema_ddl(ACCESS_MESSAGES, ["uri_request"])
    )


def decode_json_object(spark: SparkSession, data: InputSource) -> DataFrame:
    """Decode each cache message into a ``well_formed`` flag and its string fields, named by their JSON keys."""
    messages = get_feed_source(spark, data).read(CACHE_MESSAGES)
    decoded = decode.decode_objects(
        messages, decode.event_schema_ddl(CACHE_MESSAGES, _TEXT_COLUMNS)
    )
    return decoded.select(
        "message_id", isnotnull("event").alias("well_formed"), "event.*"
    )


def decode_json_array(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the array elements and JSON objects in each access message. Counts are null for a malformed payload."""
    return _read_access_batches(spark, data).select(
        "message_id",
        array_size("events").alias("elements"),
        array_size(array_compact("events")).alias("objects"),
    )


def flatten_json_batch(spark: SparkSession, data: InputSource) -> DataFrame:
    """Explode each access message into one row per element, with the URL if the element is an object."""
    elements = decode.flatten_batches(_read_access_batches(spark, data)).filter(
        "element_index IS NOT NULL"
    )
    return elements.select(
        "message_id", "element_index", isnotnull("event").alias("is_object"), "event.*"
    )


def lookup_json_fields(spark: SparkSession, data: InputSource) -> DataFrame:
    """Extract the string columns of each JSON request using its feed's key mapping."""
    return _read_events(spark, data, REQUEST_MESSAGES, *_TEXT_COLUMNS).select(
        *_EVENT_ID, *_TEXT_COLUMNS
    )


def cast_fields(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the numeric columns of each JSON request after casting."""
    return _read_events(spark, data, REQUEST_MESSAGES, *_NUMBER_COLUMNS).select(
        *_EVENT_ID, *_NUMBER_COLUMNS
    )


def build_request_uri(spark: SparkSession, data: InputSource) -> DataFrame:
    """Build each server log entry's URL both as stored and with a null query string treated as empty."""
    source = get_feed_source(spark, data)
    return union_all(
        source.read(feed).select(
            lit(feed.name).alias("feed"),
            request_uri(feed).alias("uri_request"),
            request_uri(feed, null_query_as_empty=True).alias("lenient_uri"),
        )
        for feed in SERVER_LOGS
    )


def tag_and_pad(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each server log entry's product tag, with typed nulls for the columns missing from all logs."""
    source = get_feed_source(spark, data)
    columns = ("record_uniq", "product", "request_duration", "additional")
    return log_records(SERVER_LOGS, source.read, columns).select("feed", *columns)


def parse_iso_timestamp(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the raw and parsed timestamps of each JSON request."""
    return _read_events(spark, data, REQUEST_MESSAGES).select(
        *_EVENT_ID, "raw_time", "event_time"
    )


def parse_local_timestamp(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the raw and parsed timestamps of each server log entry."""
    return _read_events(spark, data, SERVER_LOGS).select(
        "feed", "raw_time", "event_time"
    )


def format_job_id(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the hourly and daily job IDs for each request's event time."""
    return _read_timed_events(spark, data).select(
        "event_time",
        times.hour_label(times.hour_number("event_time")).alias("hour_job_id"),
        times.day_label(times.local_date("event_time")).alias("day_job_id"),
    )


def minutes_between(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the minutes from each JSON request to the arrival of its message, truncated toward zero."""
    delay_minutes = times.whole_units_between("received_at", "event_time", MINUTE)
    return _read_timed_events(spark, data, REQUEST_MESSAGES).select(
        *_EVENT_ID, delay_minutes.alias("minutes_to_queue")
    )


def hours_between(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the hours from each site report's last post to its event time, truncated toward zero."""
    idle_hours = times.whole_units_between("event_time", "last_post", HOUR)
    return read_input_site_reports(spark, data, "last_post").select(
        "message_id", idle_hours.alias("hours_since_post")
    )


def partition_coordinates(spark: SparkSession, data: InputSource) -> DataFrame:
    """Derive each request's expected partition values from its event time and its feed's lag."""
    partition_values = folder_partition_values(
        times.hour_number("event_time"), "lag_days"
    )
    partition_columns = [
        value.alias(f"own_{level}") for level, value in partition_values.items()
    ]
    return _read_timed_events(spark, data).select(
        "feed", "event_time", *partition_columns
    )


def filter_hour_window(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return one row per request and matching truncated hour window, flagging those also in the exact window."""
    candidates = windows.with_candidate_hours(
        _read_timed_events(spark, data), WindowMode.TRUNCATED
    )
    in_exact_window = windows.in_hour_window(
        "event_time", times.hour_start("load_hour"), WindowMode.EXACT
    )
    return candidates.select(
        "feed", "event_time", "job_id", in_exact_window.alias("in_exact_window")
    )


def filter_day_window(spark: SparkSession, data: InputSource) -> DataFrame:
    """Filter site reports to the truncated window of their folder's day, flagging those also in the exact window."""
    in_window = {
        mode: windows.in_day_window("event_time", times.hour_start("load_hour"), mode)
        for mode in WindowMode
    }
    reports = _reports_by_folder_day(spark, data).filter(
        in_window[WindowMode.TRUNCATED]
    )
    return reports.select(
        "message_id",
        "event_time",
        "job_id",
        in_window[WindowMode.EXACT].alias("in_exact_window"),
    )


def filter_late_rows(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the requests in the expected folder for their event hour, with that folder's partition values."""
    return (
        _read_timed_events(spark, data)
        .filter(windows.in_expected_folder())
        .select("feed", "event_time", *HOUR_LEVELS)
    )


def normalize_access_json(spark: SparkSession, data: InputSource) -> DataFrame:
    """Normalize each event in the web hosts' batched messages to a request record."""
    return normalized_requests(get_feed_source(spark, data), ACCESS_MESSAGES)


def normalize_cache_json(spark: SparkSession, data: InputSource) -> DataFrame:
    """Normalize each cache tier message to a request record."""
    return normalized_requests(get_feed_source(spark, data), CACHE_MESSAGES)


def normalize_apache_2gh(spark: SparkSession, data: InputSource) -> DataFrame:
    """Normalize each entry of the older Apache log to a request record. The URI stem includes the site."""
    return normalized_requests(get_feed_source(spark, data), feeds.APACHE_2GH_LOG)


def normalize_apache_4gh(spark: SparkSession, data: InputSource) -> DataFrame:
    """Normalize each entry of the newer Apache log to a request record. The URI stem includes the site."""
    return normalized_requests(get_feed_source(spark, data), feeds.APACHE_4GH_LOG)


def normalize_iis6(spark: SparkSession, data: InputSource) -> DataFrame:
    """Normalize each IIS 6 log entry to a request record. No scheme or site is prepended to the URI stem."""
    return normalized_requests(get_feed_source(spark, data), feeds.IIS6_LOG)


def normalize_iis7(spark: SparkSession, data: InputSource) -> DataFrame:
    """Normalize each IIS 7 log entry to a request record. The site in the URL comes from ``site_name``."""
    return normalized_requests(get_feed_source(spark, data), feeds.IIS7_LOG)


def normalize_server_logs(spark: SparkSession, data: InputSource) -> DataFrame:
    """Normalize each entry of the four server logs to a request record."""
    return normalized_requests(get_feed_source(spark, data), *SERVER_LOGS)


def union_feeds(spark: SparkSession, data: InputSource) -> DataFrame:
    """Union the request records of all six feeds. Source identifiers that a feed lacks are null."""
    events = _read_events(
        spark, data, feeds.REQUEST_FEEDS, *REQUEST_COLUMNS, "record_uniq"
    )
    return events.select("feed", "message_id", "record_uniq", *REQUEST_COLUMNS)


def extract_site_reports(spark: SparkSession, data: InputSource) -> DataFrame:
    """Extract the typed site, database and counter fields of every parseable site report."""
    return read_input_site_reports(spark, data, *SITE_REPORT_COLUMNS)


def label_site_reports(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return each site report's fields, the JSON type of its ``plugins`` value, and its folder's daily job ID."""
    reports = _reports_by_folder_day(spark, data)
    return reports.select(
        *SITE_REPORT_COLUMNS, json_type("plugins").alias("plugins_type"), "job_id"
    )


def normalize_site_reports(spark: SparkSession, data: InputSource) -> DataFrame:
    """Convert each site report to inventory rows with its folder's daily job ID, without window filtering."""
    return site_reports.with_sorted_plugin_entries(
        site_reports.inventory_rows(_reports_by_folder_day(spark, data))
    )


def flatten_plugins(spark: SparkSession, data: InputSource) -> DataFrame:
    """Explode each report's plugin list and count the entries per element. The count is null for non-objects."""
    elements = site_reports.flatten_plugins(
        read_input_site_reports(spark, data, "url", "plugins")
    )
    return elements.withColumn("entries", array_size(map_keys("plugins_map"))).drop(
        "plugins_map"
    )


def cast_plugins_map(spark: SparkSession, data: InputSource) -> DataFrame:
    """Cast each element of each report's plugin list to a typed map and return its sorted entries."""
    elements = site_reports.flatten_plugins(
        read_input_site_reports(spark, data, "plugins")
    )
    return site_reports.with_sorted_plugin_entries(elements).drop("event_time")


def flatten_site_plugins(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return one row per plugin entry of each site report, regardless of the shape of its ``plugins`` value."""
    entries = site_reports.plugin_entries(
        read_input_site_reports(spark, data, "url", "plugins")
    )
    return entries.select(
        "message_id",
        "url",
        "event_time",
        "element_index",
        "plugin_key",
        "pnum",
        "pname",
    )
