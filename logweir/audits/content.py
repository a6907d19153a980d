"""Payload audits for schema drift, lossy casts and column completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    posexplode_outer,
    struct,
    trim,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from logweir.functions.json import json_type, to_member_map, tag_strings
from logweir.functions.numbers import has_fraction, is_number, truncate_to_integer
from logweir.functions.times import parse_iso_timestamp
from logweir.operators.columns import union_all
from logweir.operators.decode import decode_events, extract_raw_records, with_event_time
from logweir.operators.groups import with_share
from logweir.schemas import INT, REQUEST_SCHEMA, TIME
from logweir.sources import FeedSource
from logweir.sources.feeds import MESSAGE_FEEDS, SITE_MESSAGES, MessageFeed


def _explode_json_keys(source: FeedSource, feed: MessageFeed) -> DataFrame:
    """Explode each event into one row per top-level key. An empty event yields one row with a null key."""
    events = decode_events(
        source.read(feed), feed, "map<string, string>", tag_strings("json")
    ).filter("event IS NOT NULL")
    members = posexplode_outer(to_member_map("event")).alias(
        "position", "json_key", "value"
    )
    return events.select("received_at", members).select(
        lit(feed.name).alias("feed"),
        "json_key",
        json_type("value").alias("value_type"),
        col("json_key").isin(*feed.keys.values()).alias("mapped"),
        "received_at",
        (zeroifnull("position") == 0).alias("opens_event"),
    )


def profile_json_keys(source: FeedSource) -> DataFrame:
    """Report frequency, first and last arrival, and mapping status per message feed, top-level key and JSON type."""
    counts = (
        union_all(_explode_json_keys(source, feed) for feed in MESSAGE_FEEDS)
        .groupBy("feed", "json_key", "value_type", "mapped")
        .agg(
            count("*").alias("occurrences"),
            count_if("opens_event").alias("events"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    return (
        with_share(counts, ["feed"], "occurrences", total_of="events")
        .filter("json_key IS NOT NULL")
        .select(
            "feed",
            "json_key",
            "value_type",
            "occurrences",
            "share",
            "first_received",
            "last_received",
            "mapped",
        )
    )


def _extract_numeric_values(source: FeedSource, feed: MessageFeed) -> DataFrame:
    """Return one row per event and numeric key, with the raw ``value`` and a ``has_32_bits`` flag for INT columns."""
    integer_fields = [
        field for field in feed.record if isinstance(field.dataType, IntegralType)
    ]
    records = extract_raw_records(
        source.read(feed), feed, [field.name for field in integer_fields]
    )
    if feed is SITE_MESSAGES:
        # Site reports are invalid without an event time, whereas requests without one are still audited.
        records = with_event_time(records, parse_iso_timestamp)
    value_structs = [
        struct(
            lit(feed.keys[field.name]).alias("json_key"),
            lit(field.dataType == INT).alias("has_32_bits"),
            col(field.name).alias("value"),
        )
        for field in integer_fields
    ]
    return records.filter("fault IS NULL").select("feed", inline(array(*value_structs)))


def audit_numeric_casts(source: FeedSource) -> DataFrame:
    """Count cast outcomes (preserved, truncated, missing, non-numeric, overflow) per message feed and numeric key."""
    raw_value = col("value")
    integer_value = col("whole")
    outcome = (
        when(raw_value.isNull(), "missing")
        .when(integer_value.isNull() & ~is_number(raw_value), "junk")
        .when(
            integer_value.isNull()
            | (col("has_32_bits") & integer_value.try_cast("int").isNull()),
            "overflow",
        )
        .when(
            (raw_value != integer_value.cast("string")) & has_fraction(raw_value), "cut"
        )
        .otherwise("kept")
    )
    return (
        union_all(_extract_numeric_values(source, feed) for feed in MESSAGE_FEEDS)
        .withColumn("whole", truncate_to_integer(raw_value, "bigint"))
        .groupBy("feed", "json_key", outcome.alias("outcome"))
        .agg(count("*").alias("occurrences"))
    )


def profile_columns(requests: DataFrame) -> DataFrame:
    """Compute row, null, blank and exact distinct counts per product and column."""
    string_columns = [
        (unix_millis(field.name) if field.dataType == TIME else col(field.name))
        .cast("string")
        .alias(field.name)
        for field in REQUEST_SCHEMA
    ]
    value_count = col("count")
    return (
        requests.select(*string_columns)
        .unpivot("product", None, "column_name", "value")
        .groupBy("product", "column_name", "value")
        .count()
        .groupBy("product", "column_name")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(when(isnull("value"), value_count).otherwise(0)).alias("null_count"),
            F.sum(when(trim("value").isin("", "-"), value_count).otherwise(0)).alias(
                "blank_count"
            ),
            count("value").alias("distinct_count"),
        )
    )
