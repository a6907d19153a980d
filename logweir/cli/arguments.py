"""Shared CLI options, and helpers that resolve them to sources and tables."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from logweir.operators.windows import WindowMode
from logweir.periods import hours_from, parse_process_time
from logweir.plans.inventory import InventoryRules
from logweir.sinks.table import Table, TableSpec
from logweir.sinks.warehouse import Warehouse
from logweir.sources import FeedSource, LandedFeeds, open_feeds
from logweir.sources.feeds import ALL_FEEDS, REQUEST_FEEDS, SITE_MESSAGES

Option = Callable[[argparse.ArgumentParser], argparse.Action]
# JSON-serializable summary returned by a command.
CommandResult = dict[str, object]

_WINDOW_MODES = [mode.value for mode in WindowMode]


def option(*flags: str, **kwargs) -> Option:
    """Wrap an ``add_argument`` call for reuse across commands."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def _validate_process_time(text: str) -> str:
    """Validate a time before Spark starts. Keep it as a string because parsing depends on the session's UTC offset."""
    try:
        parse_process_time(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def time_option(flag: str, help_text: str, required: bool = True) -> Option:
    """An option whose value is a time such as ``2014-11-20 13:00 -0700``."""
    return option(
        flag,
        type=_validate_process_time,
        metavar="TIME",
        required=required,
        help=help_text,
    )


def key_value_option(flag: str, metavar: str, help_text: str) -> Option:
    """Create a repeatable option that takes a key-value pair."""
    return option(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar=metavar,
        help=f"{help_text} (repeatable)",
    )


def window_option(default_mode: WindowMode) -> Option:
    """Create the option for exact or truncated hourly windows. The mode can only be chosen on a table's first load."""
    help_text = f"where an hour begins (default: the table's own rule, or {default_mode.value} if it has none)"
    return option("--window", choices=_WINDOW_MODES, help=help_text)


def hour_range_options(required: bool) -> tuple[Option, Option]:
    """Create the ``--start`` and ``--end`` options for a range of whole hours."""
    return (
        time_option(
            "--start",
            "a time in the first hour" + ("" if required else " (default: all hours)"),
            required,
        ),
        time_option(
            "--end", "hours that begin at or after this time are left out", required
        ),
    )


SESSION_OPTIONS = (key_value_option("--conf", "KEY=VALUE", "a Spark setting"),)
FEED_OPTIONS = (
    option(
        "--feeds",
        metavar="FOLDER",
        help="the folder that holds each feed under its name",
    ),
    key_value_option(
        "--feed-root", "FEED=FOLDER", "the root of a landed feed that lies elsewhere"
    ),
    key_value_option(
        "--feed-lag",
        "FEED=DAYS",
        "days by which a request feed's folder dates trail its requests",
    ),
    option(
        "--missing-ok",
        action="store_true",
        help="count an absent folder as empty instead of failing",
    ),
)
WAREHOUSE_OPTIONS = (
    option(
        "--database",
        default="default",
        help="the database of the tables (default: %(default)s)",
    ),
    option(
        "--warehouse",
        metavar="FOLDER",
        help="keep the tables in this folder; needed if there is no metastore",
    ),
)
TARGET_OPTIONS = (
    *WAREHOUSE_OPTIONS,
    option("--table", help="another name for the table that the command writes"),
)
DAYS_OPTION = option(
    "--day",
    dest="days",
    type=date.fromisoformat,
    action="append",
    metavar="YYYY-MM-DD",
    help="work on this date only (repeatable; default: all)",
)
OUTPUT_OPTIONS = (
    option(
        "--output",
        metavar="FOLDER",
        help="a new folder for the rows (default: show the first few)",
    ),
    option(
        "--format",
        choices=("parquet", "orc", "json"),
        default="parquet",
        help="default: %(default)s",
    ),
)
STRICT_OPTION = option(
    "--strict",
    action="store_true",
    help="fail on an unreadable record, before anything is stored",
)
GATHER_OPTION = option(
    "--no-gather",
    dest="gather",
    action="store_false",
    help="skip the shuffle that merges small files",
)
INVENTORY_OPTIONS = (
    option(
        "--lag-days",
        type=int,
        default=SITE_MESSAGES.lag_days,
        help="days by which a folder trails the loaded day",
    ),
    option(
        "--window",
        choices=_WINDOW_MODES,
        default="truncated",
        help="where a day begins (default: %(default)s)",
    ),
    option(
        "--keep-empty",
        action="store_true",
        help="keep a row for a report with an empty plugin list",
    ),
)


@dataclass(frozen=True)
class Call:
    """The Spark session and parsed options for a command invocation."""

    spark: SparkSession
    options: argparse.Namespace

    def source(self) -> FeedSource:
        """Build the feed source from ``FEED_OPTIONS``."""
        folder = self.options.feeds
        roots = dict(self.options.feed_root)
        lags = dict(self.options.feed_lag)
        unknown_feeds = (roots.keys() - {f.name for f in ALL_FEEDS}) | (
            lags.keys() - {f.name for f in REQUEST_FEEDS}
        )
        if unknown_feeds:
            raise ValueError(f"no such feed: {', '.join(sorted(unknown_feeds))}")
        feeds = [
            replace(feed, lag_days=int(lags.get(feed.name, feed.lag_days)))
            for feed in REQUEST_FEEDS
        ]
        if folder and not roots:
            return open_feeds(self.spark, folder, self.options.missing_ok, feeds)
        default_roots = (
            {feed.name: f"{folder}/{feed.name}" for feed in ALL_FEEDS} if folder else {}
        )
        return LandedFeeds(
            self.spark, default_roots | roots, self.options.missing_ok, feeds
        )

    def warehouse(self) -> Warehouse:
        """Return the warehouse specified by ``WAREHOUSE_OPTIONS``."""
        return Warehouse(self.spark, self.options.database, self.options.warehouse)

    def target(self, spec: TableSpec) -> Table:
        """Return the target table specified by ``TARGET_OPTIONS``."""
        return self.warehouse().table(spec, self.options.table)

    def hours(self) -> list[datetime] | None:
        """Return the hours specified by ``hour_range_options``, or ``None`` for all hours."""
        if self.options.start is None and self.options.end is None:
            return None
        if self.options.start is None or self.options.end is None:
            raise ValueError("give both --start and --end, or neither")
        return hours_from(
            parse_process_time(self.options.start), parse_process_time(self.options.end)
        )

    def inventory_rules(self) -> InventoryRules:
        """Build the inventory rules from ``INVENTORY_OPTIONS``."""
        return InventoryRules(
            self.options.lag_days,
            WindowMode(self.options.window),
            self.options.keep_empty,
        )

    def emit(self, df: DataFrame) -> None:
        """Write the DataFrame as specified by ``OUTPUT_OPTIONS``, or show its first rows if no output path is set."""
        if self.options.output:
            df.write.format(self.options.format).save(self.options.output)
        else:
            df.show(truncate=60)
