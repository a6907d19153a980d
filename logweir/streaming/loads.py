"""Streaming ingestion into the request and inventory tables, using the same mappings as the batch loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from logweir.functions.times import local_date
from logweir.operators.columns import union_all
from logweir.operators.requests import request_records
from logweir.operators.site_reports import site_records
from logweir.operators.windows import WindowMode
from logweir.plans.access_logs import ACCESS_LOGS_TABLE
from logweir.plans.erasure import enforce_erasure
from logweir.plans.inventory import InventoryRules
from logweir.plans.maintenance import enforce_retention
from logweir.plans.rules import TableRules
from logweir.schemas import INT, LONG, REQUEST_SCHEMA, TEXT
from logweir.scratch import materialize
from logweir.sinks.table import Table, TableSpec
from logweir.sources import LandedFeeds
from logweir.sources.feeds import MessageFeed
from logweir.streaming.running import StreamConfig, append_once

UNIQUE_REQUESTS_TABLE = TableSpec(
    name="unique_requests",
    comment="The requests of each queue message, once however often it was delivered",
    schema=StructType(
        [
            StructField("feed", TEXT),
            StructField("message_id", LONG),
            StructField("element_index", INT),
            *REQUEST_SCHEMA,
            StructField("received_day", DateType()),
        ]
    ),
    partition_by=("received_day",),
    options=ACCESS_LOGS_TABLE.options,
)

# Per-feed file limit for each micro-batch, so that an interruption during a backlog loses little work.
MAX_FILES_PER_BATCH = 20_000

_EVENT_KEY = ["feed", "message_id", "element_index"]


def stream_access_logs(
    source: LandedFeeds,
    table: Table,
    config: StreamConfig,
    window_mode: WindowMode | None = None,
    max_files: int = MAX_FILES_PER_BATCH,
    gather: bool = True,
) -> StreamingQuery:
    """Append requests to ``table`` as files land, including late arrivals. New tables default to ``WindowMode.EXACT``.

    Table rules are reloaded for every micro-batch, so retention and erasure also apply to data that arrives later. If
    ``gather`` is set, each micro-batch is rebalanced to produce fewer files.
    """

    def load_current_rules() -> TableRules:
        return TableRules.of(table).settled(
            source, window_mode, WindowMode.EXACT, filled_by="a stream"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_df = load_current_rules().rows_for(table, batch_df)
        if append_once(
            table, table.clustered(output_df) if gather else output_df, batch_id
        ):
            # Files staged before an interruption may predate a rule change.
            enforce_retention(table)
            enforce_erasure(table)

    load_current_rules().save(table)
    return config.start(
        request_records(
            source.request_feeds, lambda feed: source.stream(feed, max_files)
        ),
        write_batch,
        table,
    )


def stream_site_inventory(
    source: LandedFeeds,
    table: Table,
    config: StreamConfig,
    rules: InventoryRules = InventoryRules(),
    max_files: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append inventory rows to ``table`` as report files land."""
    inventory_df = rules.rows_of_every_day(
        site_records(source.stream(rules.feed, max_files), feed=rules.feed)
    )
    rules.keep_with(table, source, filled_by="a stream")
    return config.start(inventory_df, partial(append_once, table), table)


def stream_unique_requests(
    source: LandedFeeds,
    table: Table,
    config: StreamConfig,
    max_files: int = MAX_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append queue message events to ``table``, deduplicating redeliveries no matter how late they arrive.

    All deliveries of a message share the same ``received_at``, so each micro-batch is anti-joined only against its own
    day partitions and per-feed message ID ranges. The same check makes micro-batch replays idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        deduped_df = materialize(batch_df.dropDuplicates(_EVENT_KEY))
        if partitions := table.partitions_of(deduped_df):
            id_ranges = (
                deduped_df.groupBy("feed")
                .agg(F.min("message_id"), F.max("message_id"))
                .collect()
            )
            range_filters = (
                (col("feed") == feed) & col("message_id").between(*bounds)
                for feed, *bounds in id_ranges
            )
            existing_df = union_all(
                table.read_partitions(partitions).filter(condition)
                for condition in range_filters
            )
            table.append(
                table.clustered(deduped_df.join(existing_df, _EVENT_KEY, "left_anti"))
            )

    feeds = [feed for feed in source.request_feeds if isinstance(feed, MessageFeed)]
    events_df = request_records(
        feeds, lambda feed: source.stream(feed, max_files)
    ).filter("event_time IS NOT NULL")
    output_df = events_df.fillna({"element_index": 0}).withColumn(
        "received_day", local_date("received_at")
    )
    return config.start(output_df.select(*table.columns), write_batch, table)
