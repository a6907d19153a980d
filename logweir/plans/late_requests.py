"""Merge late-arriving requests, which regular loads miss because they landed in a later folder.

Requests have no unique key, and a late request may be identical to a stored one, so the merge compares row counts:
any rows in a partition beyond its on-time requests were added by earlier merges. This makes the merge idempotent,
even after an interruption, without tracking merged rows or rewriting files.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, when, zeroifnull

from logweir.operators.columns import union_all
from logweir.operators.groups import replicate_rows
from logweir.operators.windows import WindowMode, in_expected_folder
from logweir.plans.access_logs import (
    collect_distinct_hours,
    in_hours,
    read_available_records,
)
from logweir.plans.rules import TableRules
from logweir.plans.verify import checksum, fingerprint
from logweir.schemas import ACCESS_LOGS_SCHEMA, REQUEST_COLUMNS
from logweir.scratch import materialize
from logweir.sinks.table import Table
from logweir.sources import FeedSource

MAX_HOURS_LATE = 48

# Exclude ``client_ip``: an interrupted retention run may have masked only some of the stored addresses.
_COMPARISON_COLUMNS = [name for name in REQUEST_COLUMNS if name != "client_ip"]


def _expected_requests(
    source: FeedSource,
    table: Table,
    rules: TableRules,
    hours: Collection[datetime] | None,
) -> DataFrame:
    """Return the requests that the table should contain for ``hours`` under ``rules``, with an ``is_late`` flag."""
    rows = rules.rows_for(
        table, read_available_records(source, hours, rules.max_hours_late)
    ).filter(in_hours(hours))
    return rows.select(
        *ACCESS_LOGS_SCHEMA.names, (~in_expected_folder()).alias("is_late")
    )


def _subtract_already_merged(
    late: DataFrame, stored: DataFrame, on_time: DataFrame
) -> DataFrame:
    """Subtract previously merged rows from the late ``copies``. Stored and on-time rows shuffle only as fingerprints."""
    merged_counts = (
        union_all(
            [stored.withColumn("sign", lit(1)), on_time.withColumn("sign", lit(-1))]
        )
        .groupBy("event_time", fingerprint(_COMPARISON_COLUMNS).alias("fingerprint"))
        .agg(F.sum("sign").alias("merged"))
        .filter("merged > 0")
    )
    fingerprint_window = Window.partitionBy("event_time", "fingerprint").orderBy(
        "client_ip"
    )
    return (
        late.withColumn("fingerprint", fingerprint(_COMPARISON_COLUMNS))
        .join(merged_counts, ["event_time", "fingerprint"], "left")
        .withColumn(
            "copies",
            least(
                "copies",
                F.sum("copies").over(fingerprint_window) - zeroifnull("merged"),
            ),
        )
        .filter("copies > 0")
    )


def merge_late_requests(
    source: FeedSource,
    table: Table,
    hours: Collection[datetime] | None = None,
    max_hours_late: int = MAX_HOURS_LATE,
) -> DataFrame:
    """Append missing late requests for ``hours`` (default: all) to an exact-window table and return the added rows.

    A single pass over the feeds finds the late requests and computes a checksum of each hour's on-time requests.
    Row-level comparison runs only for hours whose stored checksum differs. The largest ``max_hours_late`` used so
    far is saved in the table rules, so later loads keep these requests. Retention and erasure apply to added rows.
    """
    rules = TableRules.of(table).settled(source, WindowMode.EXACT)
    rules = replace(rules, max_hours_late=max(rules.max_hours_late, max_hours_late))
    rules.save(table)
    aggregates = (
        count("*").alias("copies"),
        checksum(_COMPARISON_COLUMNS).alias("checksum"),
    )
    expected_totals = materialize(
        _expected_requests(source, table, rules, hours)
        .groupBy("job_id", when(col("is_late"), struct(*REQUEST_COLUMNS)).alias("late"))
        .agg(*aggregates)
    )
    late = expected_totals.filter("late IS NOT NULL").select(
        "late.*", "job_id", "copies"
    )

    table.recover_partitions()
    stored = table.read_all() if hours is None else table.read().filter(in_hours(hours))
    stored_totals = stored.groupBy("job_id").agg(*aggregates)
    mismatched_hours = collect_distinct_hours(
        stored_totals.join(
            expected_totals.filter("late IS NULL"), stored_totals.columns, "left_anti"
        )
    )
    if mismatched_hours:
        on_time = _expected_requests(
            source, table, replace(rules, max_hours_late=0), mismatched_hours
        )
        late = _subtract_already_merged(
            late, stored.filter(in_hours(mismatched_hours)), on_time
        )

    added = materialize(
        replicate_rows(late, "copies").select(*ACCESS_LOGS_SCHEMA.names)
    )
    table.append(table.clustered(added))
    return added
