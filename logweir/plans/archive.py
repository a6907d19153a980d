"""Archive full server log entries in a columnar format, and deduplicate redelivered entries."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from logweir.operators.columns import union_all
from logweir.plans.erasure import exclude_erased_accounts
from logweir.schemas import INT, LOG_ENTRY_SCHEMA, TEXT
from logweir.sinks.table import Table, TableSpec
from logweir.sources import FeedSource
from logweir.sources.feeds import DAY_LEVELS, HOUR_LEVELS, ServerLogFeed

ENTRY_COLUMNS = ("feed", *LOG_ENTRY_SCHEMA.names, *HOUR_LEVELS)
ACCOUNT_FIELD = "customer_id"

ARCHIVE_TABLE = TableSpec(
    name="server_log_archive",
    comment="Server log entries as they were shipped, by feed and folder date",
    schema=StructType(
        [
            *LOG_ENTRY_SCHEMA,
            StructField("hour", INT),
            StructField("feed", TEXT),
            *(StructField(level, INT) for level in DAY_LEVELS),
        ]
    ),
    partition_by=("feed", *DAY_LEVELS),
    file_format="parquet",
    options={"compression": "zstd"},
)


def _server_log_feeds(source: FeedSource) -> list[ServerLogFeed]:
    return [feed for feed in source.request_feeds if isinstance(feed, ServerLogFeed)]


def read_log_entries(
    source: FeedSource, days: Collection[date] | None = None
) -> DataFrame:
    """Read raw server log entries for the given folder dates (all by default), with ``feed`` and partition values."""
    feeds = _server_log_feeds(source)
    return union_all(
        source.read_days(feed, days).select(lit(feed.name).alias("feed"), "*")
        for feed in feeds
    )


def archive_logs(
    source: FeedSource,
    table: Table,
    days: Collection[date] | None = None,
    gather: bool = True,
) -> None:
    """Archive the server logs for ``days`` (all by default). Archived days no longer in the source are retained.

    Erased accounts are excluded. With ``gather``, entries are repartitioned to write fewer files.
    """
    entries = exclude_erased_accounts(
        table, read_log_entries(source, days), ACCOUNT_FIELD
    )
    table.overwrite(table.clustered(entries) if gather else entries)


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries redelivered by a collector, keeping the earliest folder and the number of ``copies``.

    Only entries with a collector-assigned ``record_uniq`` ID are deduplicated, since identical lines without one
    may be separate requests. IDs are reused, so all other fields must match too.
    """
    # Entries without an ID go through the same aggregation so that the logs are scanned once. Identical ones are counted
    # per folder and input partition, then exploded back. Numeric aggregates let Spark use hash instead of sort aggregation.
    has_record_id, year, month, day, hour = isnotnull("record_uniq"), *map(
        col, HOUR_LEVELS
    )
    fallback_group_key = when(
        ~has_record_id, struct(*HOUR_LEVELS, spark_partition_id())
    )
    folder_sort_key = ((year.cast("bigint") * 1000 + month) * 1000 + day) * 1000 + hour
    return (
        entries.withColumn("unmarked_origin", fallback_group_key)
        .groupBy("feed", *LOG_ENTRY_SCHEMA.names, "unmarked_origin")
        .agg(
            *(min_by(level, folder_sort_key).alias(level) for level in HOUR_LEVELS),
            count("*").alias("lines"),
        )
        .withColumn(
            "line",
            explode(sequence(lit(1), when(has_record_id, 1).otherwise(col("lines")))),
        )
        .select(
            *ENTRY_COLUMNS,
            when(has_record_id, col("lines")).otherwise(1).alias("copies"),
        )
    )
