"""Export each customer's requests as plain log lines in compressed text files.

Partitioning by account would create millions of folders named from untrusted input, so accounts are hashed
into shards instead. Each stored line starts with its URL-encoded account ID and a tab. When a shard's files
are read in filename order, the lines are sorted by account and then by event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    nullif,
    replace,
    substring_index,
    url_decode,
    url_encode,
)

from logweir.functions.times import format_local, parse_iso_timestamp
from logweir.operators.groups import sort_with_salt
from logweir.sinks.table import Table, TableSpec

# The fields that follow the timestamp in each line.
LINE_FIELDS = (
    "client_ip",
    "method",
    "uri_request",
    "http_version",
    "response_code",
    "response_size",
    "referrer",
    "user_agent",
)

EXPORT_TABLE = TableSpec(
    name="account_export",
    comment="Log lines for download, each after its URL-encoded account",
    schema="value string, shard string",
    partition_by=("shard",),
    file_format="text",
    options={"compression": "gzip"},
)

# Upper bound on the average number of lines scanned to fetch one account's logs.
LINES_PER_SHARD = 100_000_000


def _sanitize_field(name: str) -> Column:
    """Cast a field to a delimiter-safe string: null or empty becomes ``-``, and tabs and line breaks become spaces."""
    text = coalesce(nullif(col(name).cast("string"), lit("")), lit("-"))
    for separator in "\t\r\n":
        text = replace(text, lit(separator), lit(" "))
    return text


def export_logs(
    requests: DataFrame, table: Table, lines_per_shard: int = LINES_PER_SHARD
) -> None:
    """Overwrite the export with log lines for the stored ``requests``. The sort splits very large accounts by time."""
    account_requests = requests.filter("account_id IS NOT NULL").select(
        "account_id", "event_time", *LINE_FIELDS
    )
    shard_digits = len(f"{account_requests.count() // lines_per_shard:x}")
    sharded_requests = account_requests.withColumn(
        "shard", md5("account_id").substr(1, shard_digits)
    )
    value = concat_ws(
        "\t",
        url_encode("account_id"),
        format_local("event_time"),
        *map(_sanitize_field, LINE_FIELDS),
    )
    table.replace(
        sort_with_salt(
            sharded_requests, "shard", "account_id", "event_time"
        ).withColumn("value", value)
    )


def _parse_export_rows(df: DataFrame) -> DataFrame:
    lines = df.select(
        url_decode(substring_index("value", "\t", 1)).alias("account_id"),
        substring_index("value", "\t", -1 - len(LINE_FIELDS)).alias("line"),
    )
    timestamped_lines = lines.withColumn(
        "time", replace(substring_index("line", "\t", 1), lit(" "), lit("T"))
    )
    return timestamped_lines.select(
        "account_id", parse_iso_timestamp("time").alias("event_time"), "line"
    )


def read_exported_lines(table: Table) -> DataFrame:
    """Read the full export as ``account_id``, ``event_time`` and ``line``."""
    return _parse_export_rows(table.read())


def read_account_lines(table: Table, account_id: str) -> DataFrame:
    """Read one account's lines in time order, scanning only its shard."""
    in_shard = md5(lit(account_id)).startswith(col("shard"))
    matches_account = col("value").startswith(
        concat(url_encode(lit(account_id)), lit("\t"))
    )
    return _parse_export_rows(table.read().filter(in_shard & matches_account)).orderBy(
        "line"
    )
