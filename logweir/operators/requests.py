"""Normalize the six request feeds to the common request schema."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, to_json

from logweir.functions.times import parse_local_timestamp
from logweir.operators.columns import align_to_schema, union_all
from logweir.operators.decode import (
    is_event,
    extract_raw_records,
    to_typed_records,
    with_event_time,
)
from logweir.operators.windows import WindowMode, assign_hours
from logweir.schemas import LOG_ENTRY_SCHEMA, REQUEST_SCHEMA, REQUEST_COLUMNS, TEXT
from logweir.sources import FeedSource
from logweir.sources.feeds import HOUR_LEVELS, Feed, MessageFeed, ServerLogFeed

# Returns a feed's raw rows as a batch or streaming DataFrame.
FeedReader = Callable[[Feed], DataFrame]

# Maps request columns to their source fields in a tagged server log entry.
_LOG_FIELDS = {
    "product": "product",
    "account_id": "customer_id",
    "hostname": "server_name",
    "client_ip": "client_ip",
    "method": "method",
    "uri_request": "uri_request",
    "http_version": "http_version",
    "response_code": "status",
    "response_size": "bytes_sent",
    "referrer": "referrer",
    "user_agent": "user_agent",
}


def request_uri(feed: ServerLogFeed, null_query_as_empty: bool = False) -> Column:
    """Build a log entry's URL using its feed's layout. The result is null if any component is null."""
    query = coalesce("uri_query", lit("")) if null_query_as_empty else "uri_query"
    return concat(
        lit(feed.uri_prefix),
        *(query if field == "uri_query" else field for field in feed.uri_fields),
    )


def _feed_specific_columns(feed: ServerLogFeed) -> dict[str, Column]:
    """Return the column expressions that differ between server log feeds."""
    return {
        "feed": lit(feed.name),
        "lag_days": lit(feed.lag_days),
        "product": lit(feed.product),
        "uri_request": request_uri(feed),
    }


def log_records(
    feeds: Sequence[ServerLogFeed],
    read_feed: FeedReader,
    columns: Collection[str],
    keep_json: bool = False,
) -> DataFrame:
    """Return one row per log entry, with its source metadata, ``raw_time`` and the given columns.

    Each entry is tagged with its feed's product. Request columns missing from all logs are null.
    """
    entries = union_all(
        read_feed(feed).withColumns(_feed_specific_columns(feed)) for feed in feeds
    )
    return entries.select(
        "feed",
        "lag_days",
        *HOUR_LEVELS,
        lit(None).cast(TEXT).alias("fault"),
        col("request_time").alias("raw_time"),
        *align_to_schema(
            _LOG_FIELDS,
            [
                field
                for field in REQUEST_SCHEMA
                if field.name in columns and field.name != "event_time"
            ],
        ),
        *(
            name
            for name in entries.columns
            if name in columns and name not in REQUEST_COLUMNS
        ),
        *(
            [to_json(struct(*LOG_ENTRY_SCHEMA.names)).alias("json")]
            if keep_json
            else []
        ),
    )


def request_records(
    feeds: Sequence[Feed],
    read_feed: FeedReader,
    columns: Collection[str] = REQUEST_COLUMNS,
    keep_json: bool = False,
) -> DataFrame:
    """Union all records of the given request feeds, including malformed ones, without a shuffle.

    Each record has ``event_time``, ``raw_time``, ``fault`` and source metadata: ``feed``, ``lag_days``, the folder's
    partition values and, for messages, ``message_id``, ``received_at`` and ``element_index``. Other fields are decoded
    only if listed in ``columns``, which may also name raw server log fields. With ``keep_json``, ``json`` holds the
    record's raw content.
    """
    message_dfs = [
        extract_raw_records(read_feed(feed), feed, columns, keep_json)
        for feed in feeds
        if isinstance(feed, MessageFeed)
    ]
    log_feeds = [feed for feed in feeds if isinstance(feed, ServerLogFeed)]
    record_dfs = []
    if message_dfs:
        record_dfs.append(to_typed_records(union_all(message_dfs), REQUEST_SCHEMA))
    if log_feeds:
        record_dfs.append(
            with_event_time(
                log_records(log_feeds, read_feed, columns, keep_json),
                parse_local_timestamp,
            )
        )
    return union_all(record_dfs)


def normalized_requests(source: FeedSource, *feeds: Feed) -> DataFrame:
    """Return the given feeds' requests from all folders, including those with an unparseable timestamp."""
    return (
        request_records(feeds, source.read).filter(is_event()).select(*REQUEST_COLUMNS)
    )


def on_time_requests(
    feeds: Sequence[Feed], read_feed: FeedReader, *columns: str
) -> DataFrame:
    """Return one row per request that is in its expected folder, with its event hour as ``job_id``.

    Pass ``columns`` to skip decoding the other fields. ``event_time`` and ``job_id`` are always included.
    """
    selected_columns = [
        name
        for name in REQUEST_COLUMNS
        if not columns or name in (*columns, "event_time")
    ]
    return assign_hours(
        request_records(feeds, read_feed, selected_columns), WindowMode.EXACT
    ).select(*selected_columns, "job_id")


def access_log_rows(source: FeedSource, *columns: str) -> DataFrame:
    """Compute the rows of a rebuilt ``access_logs`` table directly from the feeds, with all or selected columns."""
    return on_time_requests(source.request_feeds, source.read, *columns)
