"""Quarantine unreadable records so that they can be inspected and replayed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from logweir.operators.columns import union_all
from logweir.operators.decode import fail_on_rejected, is_rejected
from logweir.operators.requests import request_records
from logweir.operators.site_reports import site_records
from logweir.sinks.table import Table, TableSpec
from logweir.sources import FeedSource
from logweir.sources.feeds import DAY_LEVELS, HOUR_LEVELS, SITE_MESSAGES

QUARANTINE_TABLE = TableSpec(
    name="quarantine",
    comment="Records that no load can read, with their raw content and folder",
    schema="feed string, message_id bigint, element_index int, record_uniq string, reason string, raw_time string,"
    " raw_content string, hour int, year int, month int, day int",
    partition_by=DAY_LEVELS,
)


def rejected_records(
    source: FeedSource, days: Collection[date] | None = None, strict: bool = False
) -> DataFrame:
    """The unreadable records of the seven feeds that are filed under some dates, or under any.

    With ``strict``, the plan fails at the first instead.
    """
    read_feed = partial(source.read_days, days=days)
    requests = request_records(
        source.request_feeds, read_feed, ["record_uniq"], keep_json=True
    )
    records = union_all(
        [requests, site_records(read_feed(SITE_MESSAGES), [], keep_json=True)]
    )
    if strict:
        records = fail_on_rejected(records)
    return records.filter(is_rejected()).select(
        "feed",
        "message_id",
        "element_index",
        "record_uniq",
        col("fault").alias("reason"),
        "raw_time",
        col("json").alias("raw_content"),
        *HOUR_LEVELS,
    )


def quarantine(
    source: FeedSource,
    table: Table,
    days: Collection[date] | None = None,
    strict: bool = False,
) -> None:
    """Overwrite the quarantine partitions for the given folder dates (default: all) with currently unreadable records."""
    partitions = (
        None
        if days is None
        else [(str(day.year), str(day.month), str(day.day)) for day in days]
    )
    table.replace(table.clustered(rejected_records(source, days, strict)), partitions)
