"""Reconcile ``access_logs`` against the source feeds to find the hours that need reloading."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, isnull, lit, when, xxhash64

from logweir.operators.columns import union_all
from logweir.operators.windows import WindowMode
from logweir.plans.access_logs import (
    collect_distinct_hours,
    in_hours,
    load_hours,
    read_request_records,
)
from logweir.plans.rules import TableRules
from logweir.schemas import REQUEST_COLUMNS
from logweir.sinks.table import Table
from logweir.sources import FeedSource


def fingerprint(columns: Sequence[str] = REQUEST_COLUMNS) -> Column:
    """Return a row hash for a request. Spark's hash skips nulls, so a null flag is included for each column."""
    return xxhash64(*columns, *map(isnull, columns))


def checksum(columns: Sequence[str] = REQUEST_COLUMNS) -> Column:
    """Return an order-independent checksum that matches for groups with the same requests, including duplicates."""
    return F.sum(fingerprint(columns).cast("decimal(28, 0)"))


def compare_with_feeds(
    source: FeedSource,
    table: Table,
    hours: Collection[datetime] | None = None,
    window: WindowMode | None = None,
) -> DataFrame:
    """Return ``stored_rows``, ``feed_rows`` (what a load would store now) and ``state`` per hour with rows on either side.

    The state is ``current`` if the content matches, ``stale`` if it differs, ``missing`` if nothing is stored, or
    ``orphaned`` if the feeds no longer have rows for the hour. Each task shuffles only one count and checksum per hour.
    """
    stored = table.read_all() if hours is None else table.read()
    rules = TableRules.of(table).settled(source, window, filled_by=None)
    expected = rules.rows_for(
        table, read_request_records(source, hours, rules.max_hours_late)
    )
    is_stored = col("is_stored")
    row_count = col("row_count")
    stats_by_side = (
        union_all(
            [
                stored.withColumn("is_stored", lit(True)),
                expected.withColumn("is_stored", lit(False)),
            ]
        )
        .filter(in_hours(hours))
        .groupBy("job_id", "is_stored")
        .agg(count("*").alias("row_count"), checksum().alias("checksum"))
    )
    state = (
        when(bool_and(is_stored), "orphaned")
        .when(bool_and(~is_stored), "missing")
        .when(
            (F.min(row_count) == F.max(row_count))
            & (F.min("checksum") == F.max("checksum")),
            "current",
        )
        .otherwise("stale")
    )
    return stats_by_side.groupBy("job_id").agg(
        F.sum(when(is_stored, row_count).otherwise(0)).alias("stored_rows"),
        F.sum(when(~is_stored, row_count).otherwise(0)).alias("feed_rows"),
        state.alias("state"),
    )


def reload_outdated(
    source: FeedSource,
    table: Table,
    hours: Collection[datetime] | None = None,
    window: WindowMode | None = None,
) -> list[datetime]:
    """Reload and return the stale or missing hours among ``hours`` (all by default). Orphaned hours are preserved.

    Both the comparison and the load follow the table's rules, so merged late requests are retained and IPs stay masked.
    """
    outdated_hours = collect_distinct_hours(
        compare_with_feeds(source, table, hours, window).filter(
            "state IN ('stale', 'missing')"
        )
    )
    load_hours(source, table, outdated_hours, window)
    return outdated_hours
