"""Per-table load rules, persisted in the table's folder so that all jobs apply them and none undoes another's work."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from logweir.functions.http import mask_address
from logweir.operators.windows import (
    WindowMode,
    assign_hours,
    hours_late,
    with_candidate_hours,
)
from logweir.periods import fleet_zone
from logweir.plans.erasure import exclude_erased_accounts
from logweir.sinks.table import Table
from logweir.sources import FeedSource
from logweir.sources.feeds import Feed

Value = TypeVar("Value")


class RuleMismatchError(ValueError):
    """Raised when a job's settings conflict with the rules the table was loaded with."""


@dataclass(frozen=True)
class TableRules:
    """Rules that determine which records a table stores. ``None`` means no load has set the rule yet."""

    window: str | None = None
    utc_offset: str | None = None
    lag_days: Mapping[str, int] = field(default_factory=dict)
    # Streams append and batch loads overwrite, so mixing them would duplicate a file's requests.
    filled_by: str | None = None
    # Late-arriving requests have been merged in up to this many hours of lateness.
    max_hours_late: int = 0
    # Retention cutoffs, as job IDs.
    first_kept: str = ""
    first_unmasked: str = ""

    @classmethod
    def of(cls, table: Table) -> TableRules:
        """Read the rules from a table's metadata. The session's UTC offset must match the table's."""
        rules = cls(**table.read_note("rules"))
        _resolve_rule("the offset", rules.utc_offset, str(fleet_zone()))
        return rules

    def save(self, table: Table) -> None:
        """Write these rules to the table's metadata if they have changed."""
        if asdict(self) != table.read_note("rules"):
            table.save_note("rules", asdict(self))

    def settled(
        self,
        source: FeedSource,
        window: WindowMode | None = None,
        default_window: WindowMode = WindowMode.TRUNCATED,
        filled_by: str | None = "loads",
        feeds: Sequence[Feed] | None = None,
    ) -> TableRules:
        """Return a copy with unset rules filled in from a job's settings. Raises ``RuleMismatchError`` on a conflict.

        ``feeds`` lists the feeds the job reads and defaults to the source's request feeds.
        """
        lags = {
            feed.name: _resolve_rule(
                f"the lag of {feed.name}", self.lag_days.get(feed.name), feed.lag_days
            )
            for feed in feeds or source.request_feeds
        }
        return replace(
            self,
            window=_resolve_rule(
                "the window", self.window, window and WindowMode(window).value
            )
            or default_window.value,
            utc_offset=str(fleet_zone()),
            lag_days={**self.lag_days, **lags},
            filled_by=_resolve_rule("the way of filling", self.filled_by, filled_by),
        )

    def unsettled(self) -> TableRules:
        """Return a copy reset for a rebuild from other feeds, preserving the late-data and retention rules."""
        return replace(self, window=None, lag_days={}, filled_by=None)

    def rows_for(self, table: Table, records: DataFrame) -> DataFrame:
        """Assign a ``job_id`` to request records and return the rows the table should store."""
        if self.max_hours_late:
            assigned_rows = with_candidate_hours(records, WindowMode.EXACT).filter(
                hours_late().between(0, self.max_hours_late)
            )
        else:
            assigned_rows = assign_hours(records, self.window)
        return self.permitted(table, assigned_rows)

    def permitted(self, table: Table, df: DataFrame) -> DataFrame:
        """Apply retention, IP masking and account erasure to ``df``, which must have a ``job_id`` column."""
        if self.first_kept:
            df = df.filter(col("job_id") >= self.first_kept)
        if self.first_unmasked:
            masked_ip = when(
                col("job_id") < self.first_unmasked, mask_address("client_ip")
            )
            df = df.withColumn("client_ip", masked_ip.otherwise(col("client_ip")))
        return exclude_erased_accounts(table, df, "account_id")


def _resolve_rule(
    rule_name: str, stored: Value | None, requested: Value | None
) -> Value | None:
    if None not in (stored, requested) and stored != requested:
        raise RuleMismatchError(
            f"{rule_name} of this table is {stored}, not {requested}"
        )
    return requested if stored is None else stored
