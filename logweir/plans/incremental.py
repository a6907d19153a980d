"""Incremental loads of ``access_logs`` that track progress with a cursor: the hourly run and the resumable backfill.

The cursor advances only after the rows are committed. If a run is interrupted between the two steps, the next
run reloads the same hours. That overwrites their partitions, so no duplicates are created.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from logweir.operators.windows import WindowMode
from logweir.periods import (
    HOUR,
    hour_job_id,
    hours_from,
    parse_process_time,
    batch_hours_by_days,
)
from logweir.plans.access_logs import load_hour, load_hours
from logweir.plans.loading import LoadReport
from logweir.sinks.cursor import Cursor
from logweir.sinks.table import Table
from logweir.sources import FeedSource

log = logging.getLogger(__name__)

# Retry policy for an hourly load. The delay gives a late folder time to arrive.
MAX_ATTEMPTS = 7
RETRY_DELAY_SECONDS = 180

# Limits how much an interrupted backfill has to reprocess.
DAYS_PER_COMMIT = 7


class HourFailedError(RuntimeError):
    """Raised when all attempts to load an hour have failed."""


@dataclass(frozen=True)
class HourlyRun:
    """Result of one scheduled run: ``report`` on success, otherwise the last ``error``."""

    hour: datetime
    attempts: int
    report: LoadReport | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the hour was committed and the cursor advanced."""
        return self.error is None

    def raise_if_failed(self) -> None:
        """Raise ``HourFailedError`` if the run failed."""
        if self.error is not None:
            message = f"hour {hour_job_id(self.hour)} failed {self.attempts} times: {self.error}"
            raise HourFailedError(message) from self.error


def load_next_hour(
    source: FeedSource,
    table: Table,
    cursor: Cursor,
    window: WindowMode | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    pause_seconds: float = RETRY_DELAY_SECONDS,
    on_failure: Callable[[HourlyRun], None] | None = None,
) -> HourlyRun:
    """Load the hour at the cursor, with retries, and advance the cursor by one hour on success.

    ``on_failure`` is called after each failed attempt, for alerting. Raises if the cursor is missing,
    unreadable or locked.
    """
    if max_attempts < 1:
        raise ValueError("a run needs at least one attempt")
    with cursor.held():
        hour = cursor.next_hour()
        for attempt in range(1, max_attempts + 1):
            try:
                report = load_hour(source, table, hour, window)
            except Exception as error:
                failed_run = HourlyRun(hour, attempt, error=error)
                log.warning(
                    "attempt %d of %d at hour %s failed: %s",
                    attempt,
                    max_attempts,
                    hour_job_id(hour),
                    error,
                )
                if on_failure:
                    on_failure(failed_run)
                if attempt < max_attempts:
                    time.sleep(pause_seconds)
            else:
                cursor.save(hour + HOUR)
                return HourlyRun(hour, attempt, report)
        return failed_run


def backfill(
    source: FeedSource,
    table: Table,
    cursor: Cursor,
    end: str | datetime,
    start: str | datetime | None = None,
    window: WindowMode | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
    gather: bool = True,
) -> list[LoadReport]:
    """Load every full hour that begins between ``start`` (floored to the hour) and ``end`` (exclusive).

    Hours are batched by calendar day so that no day folder is read twice, and ``cursor`` is saved after each
    commit. If ``start`` is omitted, the backfill resumes from the cursor. A failure raises and leaves
    ``cursor`` at the first uncommitted hour. Do not share this cursor with the hourly runs.
    """
    if days_per_commit < 1:
        raise ValueError("a commit needs at least one day")
    end = parse_process_time(end)
    with cursor.held():
        if start is not None:
            cursor.save(start)
        reports = []
        for hours in batch_hours_by_days(
            hours_from(cursor.next_hour(), end), days_per_commit
        ):
            reports.append(load_hours(source, table, hours, window, gather=gather))
            cursor.save(hours[-1] + HOUR)
        return reports
