"""Process operators' reload orders, typically to backfill messages that arrived after the initial load."""

from __future__ import annotations

import logging
from bisect import bisect_right
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode_outer,
    greatest,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from logweir.functions import ColumnOrName
from logweir.functions.folders import folder_path
from logweir.functions.times import (
    format_local,
    hour_label,
    hour_number,
    hour_start,
    parse_process_timestamp,
    shift_timestamp,
)
from logweir.operators.windows import WindowMode
from logweir.periods import (
    fleet_zone,
    number_of_hour,
    parse_hour_job_id,
    split_consecutive_hours,
    batch_hours_by_days,
)
from logweir.plans.access_logs import load_hours
from logweir.plans.incremental import DAYS_PER_COMMIT
from logweir.plans.loading import LoadReport
from logweir.scratch import materialize
from logweir.sinks.table import Table, TableSpec
from logweir.sinks.versioned import VersionedTable
from logweir.sources import FeedSource, MissingFolderError
from logweir.sources.feeds import DAY_LEVELS, HOUR_LEVELS, IIS6_LOG

log = logging.getLogger(__name__)

ORDER_PROGRESS_TABLE = TableSpec(
    name="order_progress",
    comment="The first numbered hour of each reload order, and the first that it has not committed",
    schema="request_id bigint, first_hour bigint, next_hour bigint",
)

ORDER_OUTCOMES_TABLE = TableSpec(
    name="order_outcomes",
    comment="How each reload order ended, for its requester",
    schema="request_id bigint, notify string, status string, hours_ordered bigint, hours_loaded bigint,"
    " rows_loaded bigint, failed_job_id string, next_process_time string",
)

# Explode long orders in two stages so that no single array holds all of an order's hours.
_HOURS_PER_BLOCK = 10_000


@dataclass(frozen=True)
class ReloadResult:
    """The reloaded hours, their combined load report, and the orders that failed validation."""

    hours: list[datetime]
    report: LoadReport
    invalid_orders: DataFrame


def validate_orders(orders: DataFrame) -> DataFrame:
    """Add each order's ``first_hour``, ``last_hour`` and ``status`` (planned, empty or invalid).

    The start time is floored to the hour but the end time is not, so any hour that starts before the end is included.
    """
    inclusive_end = shift_timestamp(
        parse_process_timestamp("end_time"), timedelta(milliseconds=-1)
    )
    orders_with_bounds = orders.withColumns(
        {
            "first_hour": hour_number(parse_process_timestamp("start_time")),
            "last_hour": hour_number(inclusive_end),
        }
    )
    has_hours = col("first_hour") <= col("last_hour")
    return orders_with_bounds.withColumn(
        "status",
        when(has_hours, "planned").when(~has_hours, "empty").otherwise("invalid"),
    )


def _explode_order_hours(orders: DataFrame, last_hour: Column) -> DataFrame:
    """Explode each order into one row per ``load_hour`` through ``last_hour``. An empty range yields one null hour."""
    blocks = when(
        col("first_hour") <= last_hour,
        sequence("first_hour", last_hour, lit(_HOURS_PER_BLOCK)),
    )
    hours = sequence("block", least(col("block") + (_HOURS_PER_BLOCK - 1), last_hour))
    return orders.withColumn("block", explode_outer(blocks)).withColumn(
        "load_hour", explode_outer(hours)
    )


def plan_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order and hour, with that hour's input folders. An order with no hours still gets one row."""
    return _explode_order_hours(validate_orders(orders), col("last_hour")).select(
        "request_id",
        hour_label("load_hour").alias("job_id"),
        "status",
        folder_path("load_hour", DAY_LEVELS).alias("day_folder"),
        folder_path("load_hour", HOUR_LEVELS).alias("hour_folder"),
        folder_path("load_hour", HOUR_LEVELS, IIS6_LOG.lag_days).alias("lagged_folder"),
    )


class _HourCoverage:
    """Membership test for a union of hour ranges. Stores one range per distinct start, regardless of range length."""

    def __init__(self, ranges: DataFrame, start_col: str, end_col: ColumnOrName):
        longest_ranges = (
            ranges.groupBy(start_col)
            .agg(F.max(end_col).alias("reach"))
            .filter(col(start_col) <= col("reach"))
        )
        bounds = sorted(longest_ranges.collect())
        self._firsts = [start for start, _ in bounds]
        self._reaches = list(accumulate((end for _, end in bounds), max))

    def __call__(self, hour: datetime) -> bool:
        index = bisect_right(self._firsts, number_of_hour(hour))
        return index > 0 and number_of_hour(hour) <= self._reaches[index - 1]

    def __len__(self) -> int:
        next_starts = [*self._firsts[1:], float("inf")]
        return sum(
            min(end + 1, next_start) - start
            for start, end, next_start in zip(self._firsts, self._reaches, next_starts)
        )


def _hours_by_feed(
    source: FeedSource, hour_filter: Callable[[datetime], bool]
) -> list[set[datetime]]:
    return [source.hours_served(feed, hour_filter) for feed in source.request_feeds]


def _hours_to_reload(
    table: Table,
    feed_hours: Iterable[set[datetime]],
    hour_filter: Callable[[datetime], bool],
) -> list[datetime]:
    """Return the hours matching ``hour_filter`` that have a source folder to read or a partition to overwrite."""
    stored_hours = {parse_hour_job_id(job_id) for (job_id,) in table.partitions()}
    return sorted(filter(hour_filter, stored_hours.union(*feed_hours)))


def reload_order_hours(
    source: FeedSource,
    table: Table,
    orders: DataFrame,
    window: WindowMode | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> ReloadResult:
    """Reload each requested hour once, in batches of ``days_per_commit`` days. Other partitions are unchanged.

    Hours with neither a folder nor a partition add no work, so an order may extend years beyond the data.
    """
    validated = validate_orders(orders)
    requested_hours = _HourCoverage(validated, "first_hour", "last_hour")
    feed_hours = _hours_by_feed(source, requested_hours)
    if not source.missing_ok and (
        missing_count := len(requested_hours) - len(set.intersection(*feed_hours))
    ):
        raise MissingFolderError(f"{missing_count} of the ordered hours lack a folder")
    invalid_orders = validated.filter("status = 'invalid'").select(*orders.columns)
    if invalid_count := invalid_orders.count():
        log.warning(
            "%d orders have a missing or unreadable time and load nothing",
            invalid_count,
        )
    hours = _hours_to_reload(table, feed_hours, requested_hours)
    loads = [
        load_hours(source, table, batch, window)
        for batch in batch_hours_by_days(hours, days_per_commit)
    ]
    report = LoadReport(
        sum(load.rows_stored for load in loads),
        sum(load.unreadable_records for load in loads),
    )
    return ReloadResult(hours, report, invalid_orders)


def _with_target_hour(orders: DataFrame, complete_hours: set[datetime]) -> DataFrame:
    """Add ``goal``: the first hour at or after ``next_hour`` that is past the order's end or not in ``complete_hours``."""
    gaps = [
        (number_of_hour(hour), number_of_hour(run[-1]) + 1)
        for run in split_consecutive_hours(complete_hours)
        for hour in run
    ]
    columns = [pa.array([pair[index] for pair in gaps], pa.int64()) for index in (0, 1)]
    next_gaps = orders.sparkSession.createDataFrame(
        pa.table(columns, ["next_hour", "next_gap"])
    )
    target_hour = least("end_hour", coalesce("next_gap", "next_hour"))
    return orders.join(next_gaps, "next_hour", "left").withColumn("goal", target_hour)


def _build_outcomes(orders: DataFrame, table: Table) -> DataFrame:
    loaded_hours = (
        _explode_order_hours(orders, col("goal") - 1)
        .select("request_id", hour_label("load_hour").alias("job_id"))
        .dropna()
    )
    rows_per_hour = (
        table.read_partitions(table.partitions_of(loaded_hours))
        .groupBy("job_id")
        .count()
    )
    rows_per_order = (
        loaded_hours.join(rows_per_hour, "job_id")
        .groupBy("request_id")
        .agg(F.sum("count").alias("rows_loaded"))
    )
    is_failed = col("goal") < col("end_hour")
    status = col("status")
    next_local_time = format_local(hour_start("goal")).substr(
        1, len("yyyy-MM-dd HH:mm")
    )
    return orders.join(rows_per_order, "request_id", "left").select(
        "request_id",
        "notify",
        when(is_failed, "failed")
        .when(status == "planned", "done")
        .otherwise(status)
        .alias("status"),
        zeroifnull(col("end_hour") - col("first_hour")).alias("hours_ordered"),
        zeroifnull(col("goal") - col("first_hour")).alias("hours_loaded"),
        zeroifnull("rows_loaded").alias("rows_loaded"),
        when(is_failed, hour_label("goal")).alias("failed_job_id"),
        concat(next_local_time, lit(time(tzinfo=fleet_zone()).strftime(" %z"))).alias(
            "next_process_time"
        ),
    )


def _upsert_by_order(table: VersionedTable, updates: DataFrame) -> None:
    table.replace(table.read().join(updates, "request_id", "left_anti").union(updates))


def run_orders(
    source: FeedSource,
    table: Table,
    orders: DataFrame,
    progress: VersionedTable,
    outcomes: VersionedTable,
    window: WindowMode | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> None:
    """Run each order up to its first hour with a missing folder, and upsert its result into ``outcomes``.

    An order is ``invalid`` without parseable times or a ``notify`` recipient, otherwise ``empty``, ``failed`` or ``done``.
    Overlapping hours are loaded once. Each order is checkpointed in ``progress`` after every commit, so the next run
    resumes interrupted or failed orders from their checkpoints and does not reload completed ones.
    """
    is_valid = (col("status") != "invalid") & (coalesce("notify", lit("")) != "")
    bounds = {
        "status": when(is_valid, col("status")).otherwise("invalid"),
        "first_hour": when(is_valid, col("first_hour")),
        "end_hour": when(is_valid, greatest("first_hour", col("last_hour") + 1)),
    }
    resumed_orders = materialize(
        validate_orders(orders)
        .withColumns(bounds)
        .join(progress.read(), ["request_id", "first_hour"], "left")
        .withColumn("next_hour", least(coalesce("next_hour", "first_hour"), "end_hour"))
    )
    feed_hours = _hours_by_feed(
        source, _HourCoverage(resumed_orders, "next_hour", col("end_hour") - 1)
    )
    if source.missing_ok:
        planned_orders = resumed_orders.withColumn("goal", col("end_hour"))
    else:
        planned_orders = materialize(
            _with_target_hour(resumed_orders, set.intersection(*feed_hours))
        )

    pending_hours = _HourCoverage(planned_orders, "next_hour", col("goal") - 1)
    for batch in batch_hours_by_days(
        _hours_to_reload(table, feed_hours, pending_hours), days_per_commit
    ):
        load_hours(source, table, batch, window)
        checkpoint_hour = greatest(
            "next_hour", least("goal", lit(number_of_hour(batch[-1]) + 1))
        )
        _upsert_by_order(
            progress,
            planned_orders.filter("status = 'planned'").select(
                "request_id", "first_hour", checkpoint_hour
            ),
        )
    _upsert_by_order(outcomes, materialize(_build_outcomes(planned_orders, table)))
