"""Load the site inventory: one row per blog install report and plugin list element."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from logweir.operators.site_reports import inventory_rows, site_records
from logweir.operators.windows import (
    WindowMode,
    assign_days,
    in_day_window,
    with_load_day,
)
from logweir.periods import DAY, day_job_id, parse_process_time
from logweir.plans.loading import LoadReport, run_load
from logweir.plans.rules import TableRules
from logweir.schemas import SITE_INVENTORY_SCHEMA
from logweir.sinks.table import Table, TableSpec
from logweir.sources import FeedSource, LandedFeeds
from logweir.sources.feeds import SITE_MESSAGES, MessageFeed

SITE_INVENTORY_TABLE = TableSpec(
    name="site_inventory",
    comment="Nightly reports on blog installs, by day of loading",
    schema=SITE_INVENTORY_SCHEMA,
    partition_by=("job_id",),
)


@dataclass(frozen=True)
class InventoryRules:
    """Rules for selecting a day's reports. A table's first load fixes its window and lag; other values are rejected.

    A day's scan starts in the last hour of the previous day. A truncated window includes that hour, so one folder is
    enough. An exact window assigns that hour to its own day, so each load reads every folder up to its own date.
    """

    # Number of days by which the folder date precedes the load date.
    lag_days: int = SITE_MESSAGES.lag_days
    window: WindowMode = WindowMode.TRUNCATED
    # Whether to emit a row for a report with an empty plugin array.
    keep_empty: bool = False

    @property
    def feed(self) -> MessageFeed:
        """The site report feed, configured with ``lag_days``."""
        return replace(SITE_MESSAGES, lag_days=self.lag_days)

    @property
    def lags(self) -> list[int]:
        """The lag of each folder that a daily load reads, in days before the load date."""
        extra_lags = (
            range(self.lag_days) if WindowMode(self.window) is WindowMode.EXACT else ()
        )
        return [self.lag_days, *extra_lags]

    def keep_with(
        self, table: Table, source: FeedSource, filled_by: str = "loads"
    ) -> None:
        """Save these rules for ``table``. Raises ``RuleMismatchError`` if it was loaded with different rules."""
        TableRules.of(table).settled(
            source, self.window, filled_by=filled_by, feeds=[self.feed]
        ).save(table)

    def rows_of_every_day(self, records: DataFrame) -> DataFrame:
        """Return the inventory rows that daily midnight loads would produce for all days in ``records``."""
        records_with_lag = records.withColumn("lag_days", explode(lit(self.lags)))
        return inventory_rows(
            assign_days(records_with_lag, self.window), self.keep_empty
        )


def load_day(
    source: FeedSource,
    table: Table,
    process_time: str | datetime,
    rules: InventoryRules = InventoryRules(),
    strict: bool = False,
) -> LoadReport:
    """Load the 24 hours starting at ``process_time`` into that date's partition, without a shuffle."""
    start = parse_process_time(process_time)
    job_id = day_job_id(start)

    def build_rows(records: DataFrame) -> DataFrame:
        window_records = records.filter(
            in_day_window("event_time", lit(start), rules.window)
        )
        return inventory_rows(
            window_records.withColumn("job_id", lit(job_id)), rules.keep_empty
        )

    folder_times = [start + (rules.lag_days - lag) * DAY for lag in rules.lags]
    records = site_records(source.read(rules.feed, folder_times), feed=rules.feed)
    rules.keep_with(table, source)
    return run_load(table, records, build_rows, [job_id], strict)


def _collect_load_days(messages: DataFrame, feed: MessageFeed) -> list[str]:
    """Return the ``job_id`` of each load day whose source folder contains any of ``messages``."""
    folders = messages.select(*feed.levels).distinct()
    load_days = with_load_day(
        folders.withColumns({"hour": lit(None), "lag_days": lit(feed.lag_days)})
    )
    return [job_id for (job_id,) in load_days.select("job_id").dropna().collect()]


def load_every_day(
    source: FeedSource,
    table: Table,
    rules: InventoryRules = InventoryRules(),
    strict: bool = False,
) -> LoadReport:
    """Load all available days in one job, with the same result as running a daily load at each midnight.

    Partitions whose source folder no longer exists are preserved.
    """
    messages = source.read(rules.feed)
    records = site_records(messages, feed=rules.feed)
    # Each landed folder already maps to one daily partition, so it needs no shuffle.
    needs_shuffle = not isinstance(source, LandedFeeds)
    days = _collect_load_days(messages, rules.feed)
    is_preserved = col("job_id").isin(
        {job_id for (job_id,) in table.partitions()}.difference(days)
    )
    rules.keep_with(table, source)
    return run_load(
        table,
        records,
        lambda df: rules.rows_of_every_day(df).filter(~is_preserved),
        days,
        strict,
        needs_shuffle,
    )
