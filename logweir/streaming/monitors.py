"""Streaming fleet monitors: per-host error rates and a blocklist of brute-force login clients.

Each micro-batch is aggregated independently, then merged into the stored totals for its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, crc32, lit, when
from pyspark.sql.streaming import StreamingQuery

from logweir.functions import http
from logweir.functions.times import hour_label, hour_number, hour_start, shift_timestamp
from logweir.operators.requests import on_time_requests
from logweir.periods import DAY, HOUR, MINUTE
from logweir.scratch import materialize
from logweir.sinks.table import TOMBSTONE_COLUMN, Table, TableSpec
from logweir.sources import LandedFeeds
from logweir.streaming.running import (
    StreamConfig,
    apply_changes_idempotently,
    local_time_window,
)

HOST_WINDOWS_TABLE = TableSpec(
    name="host_windows",
    comment="Requests and server errors per host in sliding windows, by the hour in which they start",
    schema="hostname string, window_start timestamp, requests bigint, server_errors bigint, error_rate double,"
    " log_hour string",
    partition_by=("log_hour",),
)

LOGIN_HOURS_TABLE = TableSpec(
    name="login_hours",
    comment="Login attempts per client and hour",
    schema="client_ip string, hour_start timestamp, attempts bigint, log_hour string",
    partition_by=("log_hour",),
)

BLOCKLIST_TABLE = TableSpec(
    name="login_blocklist",
    comment="Clients that guess passwords, and until when they are blocked",
    schema="client_ip string, first_hostile timestamp, hostile_hours bigint, attempts bigint, blocked_until timestamp,"
    " shard int",
    partition_by=("shard",),
)

_BLOCKLIST_SHARDS = 64


def _merge_with_stored_totals(
    table: Table,
    deltas_df: DataFrame,
    keys: Sequence[str],
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Return updated totals by aggregating each row of ``deltas_df`` with the stored row that matches on ``keys``."""
    existing_df = table.read_partitions(table.partitions_of(deltas_df)).join(
        deltas_df, list(keys), "left_semi"
    )
    grouped = (
        existing_df.select(*deltas_df.columns)
        .union(deltas_df)
        .groupBy(*keys, *table.spec.partition_by)
    )
    return grouped.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    ).withColumn(TOMBSTONE_COLUMN, lit(False))


def stream_host_windows(
    source: LandedFeeds,
    table: Table,
    config: StreamConfig,
    window_duration: timedelta = 10 * MINUTE,
    slide_duration: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Upsert per-host request counts and error rates for each sliding window into ``table``, including open windows."""
    keys = ["hostname", "window_start"]
    error_rate = col("server_errors") / col("requests")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = materialize(
            batch_df.groupBy(
                "hostname",
                local_time_window(window_duration, slide_duration)["start"].alias(
                    "window_start"
                ),
            )
            .agg(
                count("*").alias("requests"),
                count_if(http.is_server_error()).alias("server_errors"),
            )
            .withColumn("log_hour", hour_label(hour_number("window_start")))
        )

        def compute_totals() -> DataFrame:
            totals_df = _merge_with_stored_totals(
                table, deltas_df, keys, requests=F.sum, server_errors=F.sum
            )
            return totals_df.withColumn("error_rate", error_rate)

        if not deltas_df.isEmpty():
            apply_changes_idempotently(table, keys, batch_id, compute_totals)

    requests_df = on_time_requests(
        source.request_feeds, source.stream, "hostname", "response_code"
    )
    return config.start(requests_df.filter("hostname IS NOT NULL"), write_batch, table)


def _compute_blocklist_deltas(
    hourly_df: DataFrame, min_attempts: int, block_duration: timedelta
) -> DataFrame:
    """Compute per-client blocklist deltas from hours with new attempts (``gained``). Blocks run from the end of the hour."""
    already_flagged = col("attempts") - col("gained") >= min_attempts
    return (
        hourly_df.filter(col("attempts") >= min_attempts)
        .groupBy(
            "client_ip",
            (crc32("client_ip") % _BLOCKLIST_SHARDS).cast("int").alias("shard"),
        )
        .agg(
            F.min("hour_start").alias("first_hostile"),
            count_if(~already_flagged).alias("hostile_hours"),
            F.sum(
                when(already_flagged, col("gained")).otherwise(col("attempts"))
            ).alias("attempts"),
            shift_timestamp(F.max("hour_start"), HOUR + block_duration).alias(
                "blocked_until"
            ),
        )
    )


def stream_blocklist(
    source: LandedFeeds,
    login_hours: Table,
    blocklist: Table,
    config: StreamConfig,
    min_attempts: int = 10,
    block_duration: timedelta = DAY,
) -> StreamingQuery:
    """Upsert clients into ``blocklist`` when they make at least ``min_attempts`` login attempts in an hour across all sites."""
    keys = ["client_ip", "hour_start"]
    hour = hour_number("event_time")
    aggregations = {
        "first_hostile": F.min,
        "hostile_hours": F.sum,
        "attempts": F.sum,
        "blocked_until": F.max,
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(
            "client_ip",
            hour_start(hour).alias("hour_start"),
            hour_label(hour).alias("log_hour"),
        )
        deltas_df = materialize(grouped.agg(count("*").alias("attempts")))
        if deltas_df.isEmpty():
            return
        totals_df = apply_changes_idempotently(
            login_hours,
            keys,
            batch_id,
            lambda: _merge_with_stored_totals(
                login_hours, deltas_df, keys, attempts=F.sum
            ),
        )
        hourly_df = totals_df.join(
            deltas_df.select(*keys, col("attempts").alias("gained")), keys
        )
        blocklist_deltas_df = materialize(
            _compute_blocklist_deltas(hourly_df, min_attempts, block_duration)
        )
        if not blocklist_deltas_df.isEmpty():
            apply_changes_idempotently(
                blocklist,
                keys[:1],
                batch_id,
                lambda: _merge_with_stored_totals(
                    blocklist, blocklist_deltas_df, keys[:1], **aggregations
                ),
            )

    requests_df = on_time_requests(
        source.request_feeds, source.stream, "client_ip", "method", "uri_request"
    )
    return config.start(
        requests_df.filter(http.is_login_attempt()), write_batch, login_hours, blocklist
    )
