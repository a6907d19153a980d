"""Recover request fields that the standard mapping drops."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull

from logweir.operators.requests import request_records, request_uri
from logweir.operators.windows import WindowMode, assign_hours
from logweir.plans.access_logs import in_hours
from logweir.schemas import ACCESS_LOGS_SCHEMA, REQUEST_COLUMNS
from logweir.sources import FeedSource
from logweir.sources.feeds import ACCESS_MESSAGES, CACHE_MESSAGES, Feed, ServerLogFeed


def repaired_requests(
    source: FeedSource, hours: Collection[datetime] | None = None
) -> DataFrame:
    """Rebuild ``access_logs`` rows for ``hours`` (default: all) with three recovered fields and a ``repaired`` flag.

    Recovers the URL of server log entries that have no query string, the user agent of web hosts that have
    switched to the cache tier's key for it, and the server processing time as ``proc_time_us``.
    """
    fallback_keys = {"spare_agent": CACHE_MESSAGES.keys["user_agent"]}
    feeds = [
        (
            replace(feed, keys={**feed.keys, **fallback_keys})
            if feed.name == ACCESS_MESSAGES.name
            else feed
        )
        for feed in source.request_feeds
    ]

    def read_feed(feed: Feed) -> DataFrame:
        if isinstance(feed, ServerLogFeed):
            return source.read(feed, hours).withColumn(
                "spare_uri", request_uri(feed, null_query_as_empty=True)
            )
        return source.read(feed, hours)

    records = request_records(
        feeds, read_feed, [*REQUEST_COLUMNS, "spare_agent", "spare_uri", "proc_time_us"]
    )
    uri = coalesce("uri_request", "spare_uri")
    user_agent = coalesce("user_agent", "spare_agent")
    is_repaired = (isnull("uri_request") & uri.isNotNull()) | (
        isnull("user_agent") & user_agent.isNotNull()
    )
    return (
        assign_hours(records, WindowMode.EXACT)
        .filter(in_hours(hours))
        .withColumns(
            {"uri_request": uri, "user_agent": user_agent, "repaired": is_repaired}
        )
        .select(*ACCESS_LOGS_SCHEMA.names, "proc_time_us", "repaired")
    )
