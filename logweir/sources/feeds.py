"""Definitions of the seven feeds: their partition layouts and field-to-column mappings."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import ClassVar

from pyspark.sql.types import StructField, StructType

from logweir.schemas import (
    INT,
    LOG_ENTRY_SCHEMA,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    SITE_REPORT_SCHEMA,
)

DAY_LEVELS = ("year", "month", "day")
HOUR_LEVELS = (*DAY_LEVELS, "hour")

# The values of a feed partition: (year, month, day) if daily, (year, month, day, hour) if hourly.
Folder = tuple[int, ...]


def relative_path(partition: Folder) -> str:
    """Return a partition's unpadded path relative to the feed root, e.g. ``year=2014/month=12/day=1``."""
    return "/".join(f"{level}={value}" for level, value in zip(HOUR_LEVELS, partition))


def collapse_full_days(partitions: Collection[Folder]) -> set[Folder]:
    """Replace each complete set of 24 hourly partitions with its parent day partition."""
    depth = len(DAY_LEVELS)
    hours_per_day = Counter(partition[:depth] for partition in partitions)
    return {
        partition[:depth] if hours_per_day[partition[:depth]] == 24 else partition
        for partition in partitions
    }


@dataclass(frozen=True, kw_only=True)
class Feed:
    """A stream of records that lands in date-partitioned directories."""

    file_format: ClassVar[str]
    file_schema: ClassVar[StructType]
    levels: ClassVar[tuple[str, ...]]

    name: str
    # Number of days by which a partition's date lags the date of its records.
    lag_days: int = 0

    @property
    def schema(self) -> StructType:
        """The file schema followed by the partition columns."""
        return StructType(
            [*self.file_schema, *(StructField(level, INT) for level in self.levels)]
        )

    def folder_for(self, period_start: datetime) -> Folder:
        """Return the partition to read for the period starting at the given local time."""
        partition_time = period_start - timedelta(days=self.lag_days)
        return tuple(getattr(partition_time, level) for level in self.levels)

    def hours_served_by(self, partition: Folder, tz: timezone) -> list[datetime]:
        """Return the local hours loaded from a partition or its subpartitions; empty if its date or hour is invalid."""
        try:
            start = datetime(*partition, tzinfo=tz) + timedelta(days=self.lag_days)
        except (ValueError, OverflowError):
            return []
        return (
            [start]
            if len(partition) == len(HOUR_LEVELS)
            else [start.replace(hour=hour) for hour in range(24)]
        )


@dataclass(frozen=True, kw_only=True)
class MessageFeed(Feed):
    """Queue messages with a JSON payload, stored as Parquet and partitioned by day."""

    file_format = "parquet"
    file_schema = MESSAGE_SCHEMA
    levels = DAY_LEVELS

    # Schema of a parsed event. Columns in ``keys`` that are not in this schema remain strings.
    record: StructType
    # Maps column names to JSON keys.
    keys: Mapping[str, str]
    # Whether a payload is an array of events rather than a single event.
    batched: bool = False
    # Columns of an unbatched feed that hold nested values. These are kept as tagged JSON.
    nested: tuple[str, ...] = ()


@dataclass(frozen=True, kw_only=True)
class ServerLogFeed(Feed):
    """Web server log entries, stored as Avro and partitioned by hour."""

    file_format = "avro"
    file_schema = LOG_ENTRY_SCHEMA
    levels = HOUR_LEVELS

    product: str
    # The request URL is the prefix followed by these fields, with no separator.
    uri_prefix: str = "http://"
    uri_fields: tuple[str, ...] = ("uri_stem", "uri_query")


# JSON keys of request events sent by the cache tier.
_CACHE_KEYS = {
    "product": "prnm",
    "account_id": "xid",
    "hostname": "fqdn",
    "client_ip": "uip",
    "event_time": "event_time_iso8601",
    "method": "http_method",
    "uri_request": "dl",
    "http_version": "http_ver",
    "response_code": "res_code",
    "response_size": "res_size",
    "referrer": "dr",
    "user_agent": "ua",
    "request_duration": "duration",
    "additional": "residual",
}

# The web hosts use different keys for the account ID and user agent.
_ACCESS_KEYS = {**_CACHE_KEYS, "account_id": "cid", "user_agent": "us"}

# JSON keys of a site report, which describes one blog installation.
_SITE_KEYS = {
    "product": "prnm",
    "hostname": "fqdn",
    "event_time": "event_time_iso8601",
    "database_host": "db_host",
    "database_name": "db_name",
    "database_port": "db_port",
    "database_socket": "db_socket",
    "database_version": "db_version",
    "last_post": "last_post",
    "number_comments": "num_comments",
    "number_posts": "num_posts",
    "number_users": "num_users",
    "options_table": "options_table",
    "plugins": "plugins",
    "theme": "theme",
    "url": "url",
    "version": "version",
}

ACCESS_MESSAGES = MessageFeed(
    name="access_messages", record=REQUEST_SCHEMA, keys=_ACCESS_KEYS, batched=True
)
CACHE_MESSAGES = MessageFeed(
    name="cache_messages", record=REQUEST_SCHEMA, keys=_CACHE_KEYS
)
# The nightly scan is partitioned by the date of the evening it starts.
SITE_MESSAGES = MessageFeed(
    name="site_messages",
    record=SITE_REPORT_SCHEMA,
    keys=_SITE_KEYS,
    nested=("plugins",),
    lag_days=1,
)

APACHE_2GH_LOG = ServerLogFeed(name="apache_2gh_log", product="2gh-linux")
APACHE_4GH_LOG = ServerLogFeed(name="apache_4gh_log", product="4gh-linux")
IIS6_LOG = ServerLogFeed(
    name="iis6_log", product="2gh-windows", uri_prefix="", lag_days=1
)
IIS7_LOG = ServerLogFeed(
    name="iis7_log",
    product="4gh-windows",
    uri_fields=("site_name", "uri_stem", "uri_query"),
)

REQUEST_MESSAGES = (ACCESS_MESSAGES, CACHE_MESSAGES)
SERVER_LOGS = (APACHE_2GH_LOG, APACHE_4GH_LOG, IIS6_LOG, IIS7_LOG)
REQUEST_FEEDS = (*REQUEST_MESSAGES, *SERVER_LOGS)
MESSAGE_FEEDS = (*REQUEST_MESSAGES, SITE_MESSAGES)
ALL_FEEDS = (*REQUEST_FEEDS, SITE_MESSAGES)
