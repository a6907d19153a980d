"""Maintenance jobs for ``access_logs``: daily compaction and retention."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null
from pyspark.sql.types import DateType, StructField, StructType

from logweir.functions.http import mask_address
from logweir.functions.times import local_date
from logweir.operators.groups import sort_with_salt
from logweir.periods import HOUR, hour_job_id, hours_of_days, parse_process_time
from logweir.plans.access_logs import (
    ACCESS_LOGS_TABLE,
    collect_distinct_hours,
    in_hours,
)
from logweir.plans.rules import TableRules
from logweir.schemas import ACCESS_LOGS_SCHEMA
from logweir.sinks.table import Table, TableSpec

DAILY_ACCESS_LOGS_TABLE = TableSpec(
    name="daily_access_logs",
    comment="Requests by local day, ordered by account and time",
    schema=StructType([*ACCESS_LOGS_SCHEMA, StructField("log_day", DateType())]),
    partition_by=("log_day",),
    options=ACCESS_LOGS_TABLE.options,
)


class RowCountMismatchError(RuntimeError):
    """Raised when a compacted day's row count differs from that day's count in the hourly table."""


def _read_requests_for_days(hourly: Table, days: Collection[date] | None) -> DataFrame:
    """Read the requests made on ``days`` (all days if ``None``) and add a ``log_day`` column."""
    if days is None:
        return hourly.read_all().withColumn("log_day", local_date("event_time"))
    # A truncated window stores a request from a day's last minute under the first hour of the next day.
    hours = {hour + offset * HOUR for hour in hours_of_days(days) for offset in (0, 1)}
    stored = hourly.read().filter(in_hours(hours))
    return stored.withColumn("log_day", local_date("event_time")).filter(
        col("log_day").isin(list(days))
    )


def compact(hourly: Table, daily: Table, days: Collection[date] | None = None) -> None:
    """Compact ``days`` (default: all) of the hourly table into daily partitions sorted by account and time.

    The sort is global, so files cover disjoint account ranges and lookups can skip most files. Very large
    accounts are split by time. The hourly table is not modified, so an interrupted job is safe to rerun.
    Days that no longer exist in the hourly table are dropped from the daily table.
    """
    rows = _read_requests_for_days(hourly, days)
    daily.overwrite(sort_with_salt(rows, "log_day", "account_id", "event_time"))
    expected_counts = dict(rows.groupBy("log_day").count().collect())
    target_partitions = (
        daily.partitions()
        if days is None
        else daily.partitions() & {(str(day),) for day in days}
    )
    daily.drop_partitions(target_partitions - {(str(day),) for day in expected_counts})

    actual_counts = dict(
        daily.read_partitions(target_partitions).groupBy("log_day").count().collect()
    )
    mismatched_days = sorted(
        {str(day) for day, _ in expected_counts.items() ^ actual_counts.items()}
    )
    if mismatched_days:
        raise RowCountMismatchError(
            f"{daily.name} differs from {hourly.name} on {', '.join(mismatched_days)}"
        )


def apply_retention(
    table: Table, expire_before: str | datetime, mask_before: str | datetime
) -> None:
    """Drop partitions before ``expire_before`` and mask client IPs in the remaining ones before ``mask_before``.

    Scanning only the IP column identifies the partitions that still need masking, so a daily run rewrites one
    day rather than the full history. The cutoffs are saved in the table rules and never move backwards, so they
    also apply to rows that are loaded, merged or streamed later.
    """
    rules = TableRules.of(table)
    expiry_cutoff = max(
        rules.first_kept, hour_job_id(parse_process_time(expire_before))
    )
    mask_cutoff = max(
        rules.first_unmasked, hour_job_id(parse_process_time(mask_before))
    )
    replace(rules, first_kept=expiry_cutoff, first_unmasked=mask_cutoff).save(table)
    enforce_retention(table)


def enforce_retention(table: Table) -> None:
    """Drop expired partitions and mask client IPs according to the table's saved cutoffs."""
    rules = TableRules.of(table)
    table.drop_partitions(
        {(job_id,) for (job_id,) in table.partitions() if job_id < rules.first_kept}
    )

    masked_ip = mask_address("client_ip")
    rows_before_cutoff = table.read().filter(col("job_id") < rules.first_unmasked)
    unmasked_hours = collect_distinct_hours(
        rows_before_cutoff.filter(~equal_null("client_ip", masked_ip))
    )
    if unmasked_hours:
        table.overwrite(
            rows_before_cutoff.filter(in_hours(unmasked_hours)).withColumn(
                "client_ip", masked_ip
            )
        )
