"""Sender audits for clock skew and duplicate messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    sha2,
    unhex,
    when,
)

from logweir.functions.times import hour_number, hour_start, local_date
from logweir.operators.columns import union_all
from logweir.operators.windows import first_load_hour
from logweir.scratch import materialize
from logweir.sources import FeedSource
from logweir.sources.feeds import MESSAGE_FEEDS, MessageFeed


def detect_clock_errors(
    records: DataFrame, min_hours_ahead: int = 2, min_days_behind: int = 365
) -> DataFrame:
    """Count requests whose gap between event and arrival time indicates clock skew, per feed and host.

    Arrival time is the queue receipt time for messages and the folder hour for log entries. Delivery latency cannot
    explain a timestamp in the future or a year in the past. Loads drop such requests or store them in the wrong hour.
    """
    arrival_hour = col("arrival")
    lead_hours = col("lead_hours")
    is_ahead = lead_hours >= min_hours_ahead
    is_behind = lead_hours <= -24 * min_days_behind
    return (
        records.filter("event_time IS NOT NULL")
        .withColumn("arrival", coalesce(hour_number("received_at"), first_load_hour()))
        .withColumn("lead_hours", hour_number("event_time") - arrival_hour)
        .groupBy("feed", "hostname")
        .agg(
            count("*").alias("requests"),
            count_if(is_ahead).alias("ahead"),
            count_if(is_behind).alias("behind"),
            F.max(when(is_ahead, lead_hours)).alias("most_hours_ahead"),
            hour_start(F.min(when(is_ahead | is_behind, arrival_hour))).alias(
                "first_wrong"
            ),
            hour_start(F.max(when(is_ahead | is_behind, arrival_hour))).alias(
                "last_wrong"
            ),
        )
        .filter("ahead + behind > 0")
    )


def _read_hashed_deliveries(source: FeedSource, feed: MessageFeed) -> DataFrame:
    """Read deliveries with a payload ``digest``, null for payloads without an event time as they can validly repeat."""
    has_event_time = col("json").contains(feed.keys["event_time"])
    return source.read(feed).select(
        lit(feed.name).alias("feed"),
        "message_id",
        local_date("received_at").alias("received_day"),
        when(has_event_time, unhex(sha2("json", 256))).alias("digest"),
    )


def count_duplicate_messages(source: FeedSource) -> DataFrame:
    """Count duplicate deliveries, which get stored and billed twice, per message feed and day.

    Queue redeliveries keep their ``message_id``. Sender retries repeat the payload with a new one.
    """
    deliveries = union_all(
        _read_hashed_deliveries(source, feed) for feed in MESSAGE_FEEDS
    )
    messages = materialize(
        deliveries.groupBy(*deliveries.columns).agg(count("*").alias("deliveries"))
    )
    unique_payloads = (
        messages.filter("digest IS NOT NULL")
        .groupBy("feed", col("digest").alias("original"))
        .agg(min_by("received_day", "message_id").alias("received_day"))
    )
    return (
        union_all([messages, unique_payloads])
        .groupBy("feed", "received_day")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(col("deliveries") - 1).alias("redeliveries"),
            (count("digest") - count("original")).alias("retries"),
        )
    )
