"""Commands that load ``access_logs`` and the site inventory."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime, timezone

from logweir.cli.arguments import (
    FEED_OPTIONS,
    GATHER_OPTION,
    INVENTORY_OPTIONS,
    OUTPUT_OPTIONS,
    STRICT_OPTION,
    TARGET_OPTIONS,
    WAREHOUSE_OPTIONS,
    Call,
    CommandResult,
    option,
    time_option,
    window_option,
)
from logweir.operators.windows import WindowMode
from logweir.periods import format_process_time, hour_job_id
from logweir.plans import access_logs, incremental, inventory
from logweir.plans import reprocess as reloading
from logweir.plans.access_logs import ACCESS_LOGS_TABLE
from logweir.plans.inventory import SITE_INVENTORY_TABLE
from logweir.sinks.cursor import Cursor
from logweir.sources.tables import read_reload_orders


def create_tables(call: Call) -> CommandResult:
    """Create the request and inventory tables, or validate them if they already exist."""
    return {
        "tables": [
            call.warehouse().table(spec).name
            for spec in (ACCESS_LOGS_TABLE, SITE_INVENTORY_TABLE)
        ]
    }


def load_hour(call: Call) -> CommandResult:
    """Load one hour of the six request feeds."""
    options = call.options
    table = call.target(ACCESS_LOGS_TABLE)
    return asdict(
        access_logs.load_hour(
            call.source(), table, options.time, options.window, options.strict
        )
    )


def set_cursor(call: Call) -> CommandResult:
    """Set the cursor to the hour from which scheduled runs resume."""
    cursor = Cursor(call.spark, call.options.cursor)
    with cursor.held():
        cursor.save(call.options.time)
    return {"next_hour": format_process_time(cursor.next_hour())}


def load_next_hour(call: Call) -> CommandResult:
    """Load the hour at the cursor, and advance the cursor on success."""
    options = call.options
    table = call.target(ACCESS_LOGS_TABLE)
    cursor = Cursor(call.spark, options.cursor)
    run = incremental.load_next_hour(
        call.source(), table, cursor, options.window, options.attempts, options.pause
    )
    run.raise_if_failed()
    return {
        "job_id": hour_job_id(run.hour),
        "attempts": run.attempts,
        **asdict(run.report),
    }


def backfill(call: Call) -> CommandResult:
    """Backfill a range of hours, or resume an interrupted backfill."""
    options = call.options
    table = call.target(ACCESS_LOGS_TABLE)
    source = call.source()
    cursor = Cursor(call.spark, options.progress)
    commits = incremental.backfill(
        source,
        table,
        cursor,
        options.end,
        options.start,
        options.window,
        options.days_per_commit,
        options.gather,
    )
    return {
        "commits": [asdict(report) for report in commits],
        "next_hour": format_process_time(cursor.next_hour()),
    }


def catch_up(call: Call) -> CommandResult:
    """Load completed hours that are missing from the table."""
    options = call.options
    table = call.target(ACCESS_LOGS_TABLE)
    now = options.now or datetime.now(timezone.utc)
    hours = access_logs.catch_up(
        call.source(), table, options.start, now, options.window
    )
    return {"loaded": [hour_job_id(hour) for hour in hours]}


def plan_reprocess(call: Call) -> None:
    """Validate reload orders and list the hours and folders they cover, without loading any data."""
    call.emit(
        reloading.plan_orders(read_reload_orders(call.spark, call.options.orders))
    )


def reprocess(call: Call) -> CommandResult:
    """Reprocess the hours covered by operators' reload orders."""
    orders = read_reload_orders(call.spark, call.options.orders)
    result = reloading.reload_order_hours(
        call.source(), call.target(ACCESS_LOGS_TABLE), orders, call.options.window
    )
    if call.options.invalid_orders:
        result.invalid_orders.write.json(call.options.invalid_orders)
    return {
        "hours": len(result.hours),
        "invalid_orders": result.invalid_orders.count(),
        **asdict(result.report),
    }


def run_orders(call: Call) -> CommandResult:
    """Run or resume each reload order, stopping at its first failed hour, and record the outcome for the requester."""
    orders = read_reload_orders(call.spark, call.options.orders)
    table = call.target(ACCESS_LOGS_TABLE)
    progress_table, outcomes_table = (
        call.warehouse().versioned_table(
            spec, call.options.table and f"{call.options.table}_{spec.name}"
        )
        for spec in (reloading.ORDER_PROGRESS_TABLE, reloading.ORDER_OUTCOMES_TABLE)
    )
    reloading.run_orders(
        call.source(),
        table,
        orders,
        progress_table,
        outcomes_table,
        call.options.window,
    )
    return dict(
        outcomes_table.read()
        .join(orders, "request_id", "left_semi")
        .groupBy("status")
        .count()
        .collect()
    )


def rebuild(call: Call) -> CommandResult:
    """Rebuild the entire request table from all folders, using exact hourly windows."""
    options = call.options
    table = call.target(ACCESS_LOGS_TABLE)
    return asdict(
        access_logs.rebuild(
            call.source(), table, options.strict, options.gather, options.new_rules
        )
    )


def load_inventory(call: Call) -> CommandResult:
    """Load one day of site reports."""
    options = call.options
    table = call.target(SITE_INVENTORY_TABLE)
    return asdict(
        inventory.load_day(
            call.source(), table, options.time, call.inventory_rules(), options.strict
        )
    )


def backfill_inventory(call: Call) -> CommandResult:
    """Load every day of site reports."""
    table = call.target(SITE_INVENTORY_TABLE)
    return asdict(
        inventory.load_every_day(
            call.source(), table, call.inventory_rules(), call.options.strict
        )
    )


_LOAD_OPTIONS = (*FEED_OPTIONS, *TARGET_OPTIONS)
_TRUNCATED = window_option(WindowMode.TRUNCATED)
_EXACT = window_option(WindowMode.EXACT)
_CURSOR_OPTION = option(
    "--cursor", required=True, metavar="FILE", help="the file that names the next hour"
)
_RETRY_OPTIONS = (
    option(
        "--attempts",
        type=int,
        default=incremental.MAX_ATTEMPTS,
        help="tries at the hour (default: %(default)s)",
    ),
    option(
        "--pause",
        type=float,
        default=incremental.RETRY_DELAY_SECONDS,
        help="seconds to wait (default: %(default)s)",
    ),
)
_BACKFILL_OPTIONS = (
    option(
        "--progress", required=True, metavar="FILE", help="the backfill's own cursor"
    ),
    time_option(
        "--start",
        "a time in the first hour (default: the saved progress)",
        required=False,
    ),
    time_option("--end", "hours that begin at or after this time are left out"),
    option(
        "--days-per-commit",
        type=int,
        default=incremental.DAYS_PER_COMMIT,
        help="default: %(default)s",
    ),
)
_COMPLETED_HOURS_OPTIONS = (
    time_option("--start", "a time in the first hour that the table should hold"),
    time_option(
        "--now",
        "only hours that have ended by this time count (default: the clock)",
        required=False,
    ),
)
_ORDERS_OPTION = option(
    "--orders",
    required=True,
    metavar="PATH",
    help="Parquet rows of request_id, start_time and end_time",
)
_INVALID_ORDERS_OPTION = option(
    "--invalid-orders",
    metavar="FOLDER",
    help="a new folder for the unreadable orders, as JSON",
)
_NEW_RULES_OPTION = option(
    "--new-rules",
    action="store_true",
    help="accept another window or feed lag than the table has",
)

COMMANDS = (
    (create_tables, WAREHOUSE_OPTIONS),
    (
        load_hour,
        (
            time_option("--time", "the start of the hour"),
            *_LOAD_OPTIONS,
            _TRUNCATED,
            STRICT_OPTION,
        ),
    ),
    (set_cursor, (_CURSOR_OPTION, time_option("--time", "the next hour to load"))),
    (load_next_hour, (_CURSOR_OPTION, *_RETRY_OPTIONS, *_LOAD_OPTIONS, _TRUNCATED)),
    (backfill, (*_BACKFILL_OPTIONS, *_LOAD_OPTIONS, _TRUNCATED, GATHER_OPTION)),
    (catch_up, (*_COMPLETED_HOURS_OPTIONS, *_LOAD_OPTIONS, _EXACT)),
    (plan_reprocess, (_ORDERS_OPTION, *OUTPUT_OPTIONS)),
    (reprocess, (_ORDERS_OPTION, _INVALID_ORDERS_OPTION, *_LOAD_OPTIONS, _TRUNCATED)),
    (run_orders, (_ORDERS_OPTION, *_LOAD_OPTIONS, _TRUNCATED)),
    (rebuild, (*_LOAD_OPTIONS, STRICT_OPTION, GATHER_OPTION, _NEW_RULES_OPTION)),
    (
        load_inventory,
        (
            time_option("--time", "the start of the 24 hours"),
            *_LOAD_OPTIONS,
            *INVENTORY_OPTIONS,
            STRICT_OPTION,
        ),
    ),
    (backfill_inventory, (*_LOAD_OPTIONS, *INVENTORY_OPTIONS, STRICT_OPTION)),
)
