"""Streaming sessionization of requests that arrive out of order and across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logweir.functions import http
from logweir.functions.times import (
    hour_label,
    hour_number,
    to_millis,
    millis_between,
    shift_timestamp,
)
from logweir.operators.columns import union_all
from logweir.operators.groups import null_safe_join
from logweir.operators.requests import on_time_requests
from logweir.operators.sessions import (
    SESSION_GAP,
    VISITOR,
    summarize_sessions,
    visitor_requests,
)
from logweir.scratch import materialize
from logweir.sinks.table import TOMBSTONE_COLUMN, Table, TableSpec
from logweir.sources import LandedFeeds
from logweir.sources.feeds import CACHE_MESSAGES, Feed
from logweir.streaming.running import StreamConfig, apply_changes_idempotently

SESSIONS_TABLE = TableSpec(
    name="sessions",
    comment="Visits, finished or open, by the hour of their last request so far",
    schema="site string, client_ip string, user_agent string, session_start timestamp, session_end timestamp,"
    " requests bigint, total_bytes bigint, end_hour string",
    partition_by=("end_hour",),
)


def _compute_session_changes(table: Table, batch_sessions: DataFrame) -> DataFrame:
    """Merge a batch's sessions with nearby stored sessions, returning upserts plus tombstones for the replaced rows."""
    first_hour = batch_sessions.select(
        hour_label(hour_number(shift_timestamp(F.min("session_start"), -SESSION_GAP)))
    ).first()[0]
    stored_sessions = null_safe_join(
        table.read().filter(col("end_hour") >= first_hour),
        batch_sessions,
        VISITOR,
        "left_semi",
    )
    tombstone = struct("session_start", "end_hour", lit(True).alias(TOMBSTONE_COLUMN))
    visitor_window = Window.partitionBy(*VISITOR).orderBy("session_start", "end_hour")
    latest_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_sessions = (
        union_all([stored_sessions, batch_sessions])
        .withColumn("pause", millis_between("session_start", latest_end))
        .withColumn(
            "session_number",
            count_if(col("pause") > to_millis(SESSION_GAP)).over(visitor_window),
        )
        .groupBy(*VISITOR, "session_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("requests").alias("requests"),
            F.sum("total_bytes").alias("total_bytes"),
            collect_list(when(isnotnull("end_hour"), tombstone)).alias("absorbed"),
            bool_or(isnull("end_hour")).alias("has_grown"),
        )
        .filter("has_grown")
        .withColumn("end_hour", hour_label(hour_number("session_end")))
    )
    changes = array_append(
        "absorbed", tombstone.withField(TOMBSTONE_COLUMN, lit(False))
    )
    return merged_sessions.select(
        *VISITOR, "session_end", "requests", "total_bytes", inline(changes)
    )


def stream_sessions(
    source: LandedFeeds,
    table: Table,
    config: StreamConfig,
    feeds: Sequence[Feed] = (CACHE_MESSAGES,),
) -> StreamingQuery:
    """Maintain one row per session in ``table``. Arbitrarily late requests can extend or merge stored sessions."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        measures = {
            "requests": (F.sum, lit(1)),
            "total_bytes": (F.sum, http.bytes_served()),
        }
        batch_sessions = materialize(summarize_sessions(batch_df, **measures))
        if not batch_sessions.isEmpty():
            apply_changes_idempotently(
                table,
                [*VISITOR, "session_start"],
                batch_id,
                lambda: _compute_session_changes(table, batch_sessions),
            )

    requests = on_time_requests(
        feeds, source.stream, "uri_request", "client_ip", "user_agent", "response_size"
    )
    return config.start(visitor_requests(requests), write_batch, table)


def get_open_sessions(table: Table) -> DataFrame:
    """Return the sessions that end within ``SESSION_GAP`` of the latest stored request."""
    recent_sessions = table.read_partitions(sorted(table.partitions())[-2:])
    latest_end_ms = (
        recent_sessions.select(F.max(unix_millis("session_end"))).first()[0] or 0
    )
    return recent_sessions.filter(
        unix_millis("session_end") >= latest_end_ms - to_millis(SESSION_GAP)
    ).drop("end_hour")
