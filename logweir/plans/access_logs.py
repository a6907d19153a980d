"""Single-hour, multi-hour, catch-up and full loads of ``access_logs``.

Loads are idempotent: each overwrites only the partitions for its hours. They follow the table's
``TableRules``, so only the first load into a table needs to specify a ``window``.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from logweir.operators.requests import request_records
from logweir.operators.windows import WindowMode, in_hour_window
from logweir.periods import (
    HOUR,
    floor_to_hour,
    hour_job_id,
    hours_from,
    parse_hour_job_id,
    parse_process_time,
    split_consecutive_hours,
)
from logweir.plans.loading import LoadReport, run_load
from logweir.plans.rules import TableRules
from logweir.schemas import ACCESS_LOGS_SCHEMA
from logweir.sinks.table import Table, TableSpec
from logweir.sources import FeedSource

ACCESS_LOGS_TABLE = TableSpec(
    name="access_logs",
    comment="Requests to all hosting products, by hour of loading",
    schema=ACCESS_LOGS_SCHEMA,
    partition_by=("job_id",),
    # Dictionary encoding these high-cardinality columns would take a third of the ORC write time.
    options={"orc.column.encoding.direct": "client_ip,uri_request,referrer"},
)


def read_request_records(
    source: FeedSource, hours: Collection[datetime] | None, max_hours_late: int = 0
) -> DataFrame:
    """Read request records from the folders for ``hours`` and up to ``max_hours_late`` later. ``None`` reads all."""
    if hours is None or not max_hours_late:
        return request_records(
            source.request_feeds, lambda feed: source.read(feed, hours)
        )
    for feed in source.request_feeds:
        source.require_folders(feed, hours)
    return read_available_records(source, hours, max_hours_late)


def read_available_records(
    source: FeedSource, hours: Collection[datetime] | None, max_hours_late: int
) -> DataFrame:
    """Read records like ``read_request_records``, but skip missing folders."""
    hours_to_read = (
        None
        if hours is None
        else {
            hour + offset * HOUR
            for hour in hours
            for offset in range(max_hours_late + 1)
        }
    )
    return request_records(
        source.request_feeds, lambda feed: source.read_present(feed, hours_to_read)
    )


def in_hours(hours: Collection[datetime] | None) -> Column:
    """Check whether ``job_id`` is in ``hours``. ``None`` matches all hours. Long consecutive runs use range predicates."""
    if hours is None:
        return lit(True)
    job_id = col("job_id")
    runs = split_consecutive_hours(hours)
    range_predicates = (
        job_id.between(hour_job_id(run[0]), hour_job_id(run[-1]))
        for run in runs
        if len(run) >= 24
    )
    return reduce(
        or_,
        range_predicates,
        job_id.isin(
            [hour_job_id(hour) for run in runs if len(run) < 24 for hour in run]
        ),
    )


def collect_distinct_hours(df: DataFrame) -> list[datetime]:
    """Collect the distinct ``job_id`` hours. The result size is bounded by the time range, not the data volume."""
    return sorted(
        parse_hour_job_id(job_id)
        for (job_id,) in df.select("job_id").distinct().collect()
    )


def load_hour(
    source: FeedSource,
    table: Table,
    process_time: str | datetime,
    window: WindowMode | None = None,
    strict: bool = False,
) -> LoadReport:
    """Load the hour starting at ``process_time``, reading one folder per feed. The plan has no shuffle.

    Rows get the load hour as their ``job_id``, which can differ from their event hour in a truncated window.
    """
    start = parse_process_time(process_time)
    rules = TableRules.of(table).settled(source, window)
    if rules.max_hours_late:
        return load_hours(source, table, [floor_to_hour(start)], window, strict)
    job_id = hour_job_id(start)

    def to_table_rows(records: DataFrame) -> DataFrame:
        return rules.permitted(
            table,
            records.filter("event_time IS NOT NULL").withColumn("job_id", lit(job_id)),
        )

    # Filter out the other 23 hours of a daily folder early. Keep records with a null timestamp until they are counted.
    load_filter = isnull("event_time") | in_hour_window(
        "event_time", lit(start), rules.window
    )
    records = read_request_records(source, [start]).filter(load_filter)
    rules.save(table)
    return run_load(table, records, to_table_rows, [job_id], strict)


def load_hours(
    source: FeedSource,
    table: Table,
    hours: Collection[datetime],
    window: WindowMode | None = None,
    strict: bool = False,
    gather: bool = True,
) -> LoadReport:
    """Load whole local hours in one job, reading each folder once. Equivalent to loading each hour separately.

    With ``gather``, a multi-hour load is repartitioned to write fewer files. Gigabyte-sized folders do not need this.
    """
    job_ids = {hour_job_id(hour) for hour in hours}
    rules = TableRules.of(table).settled(source, window)
    if not job_ids:
        return LoadReport(rows_stored=0, unreadable_records=0)

    def to_table_rows(records: DataFrame) -> DataFrame:
        return rules.rows_for(table, records).filter(in_hours(hours))

    records = read_request_records(source, hours, rules.max_hours_late)
    rules.save(table)
    return run_load(
        table, records, to_table_rows, job_ids, strict, gather and len(job_ids) > 1
    )


def rebuild(
    source: FeedSource,
    table: Table,
    strict: bool = False,
    gather: bool = True,
    new_rules: bool = False,
) -> LoadReport:
    """Rebuild the whole table from all folders, using exact hour windows so that no request is stored twice.

    Changing the table's window mode or a feed's lag requires ``new_rules``.
    """
    saved_rules = TableRules.of(table)
    rules = (saved_rules.unsettled() if new_rules else saved_rules).settled(
        source, WindowMode.EXACT
    )
    report = run_load(
        table,
        read_request_records(source, None),
        partial(rules.rows_for, table),
        None,
        strict,
        gather,
    )
    rules.save(table)
    return report


def elapsed_hours(start: str | datetime, now: str | datetime) -> list[datetime]:
    """Return the whole hours from ``start`` that have ended by ``now``."""
    return hours_from(parse_process_time(start), floor_to_hour(parse_process_time(now)))


def catch_up(
    source: FeedSource,
    table: Table,
    start: str | datetime,
    now: str | datetime,
    window: WindowMode | None = None,
) -> list[datetime]:
    """Backfill the elapsed hours that have no committed partition, and return them.

    Progress is read from the table itself, so an interrupted hour is retried on the next run.
    """
    committed_partitions = table.partitions()
    missing_hours = [
        hour
        for hour in elapsed_hours(start, now)
        if (hour_job_id(hour),) not in committed_partitions
    ]
    load_hours(
        source,
        table,
        missing_hours,
        TableRules.of(table).settled(source, window, WindowMode.EXACT).window,
    )
    return missing_hours
