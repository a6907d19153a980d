"""Commands that run streaming queries, either once over the available files or continuously with ``--every``."""

from __future__ import annotations

from datetime import timedelta

from logweir.cli.arguments import (
    FEED_OPTIONS,
    GATHER_OPTION,
    INVENTORY_OPTIONS,
    OUTPUT_OPTIONS,
    TARGET_OPTIONS,
    WAREHOUSE_OPTIONS,
    Call,
    option,
    window_option,
)
from logweir.operators.windows import WindowMode
from logweir.plans.access_logs import ACCESS_LOGS_TABLE
from logweir.plans.inventory import SITE_INVENTORY_TABLE
from logweir.sources import LandedFeeds
from logweir.streaming import loads, monitors, sessions
from logweir.streaming.running import StreamConfig


def _build_landed_feeds(call: Call) -> LandedFeeds:
    source = call.source()
    if not isinstance(source, LandedFeeds):
        raise ValueError(
            f"a stream reads landed folders, and {call.options.feeds} holds tables"
        )
    file_retention = (
        timedelta(days=call.options.files_stay) if call.options.files_stay else None
    )
    return LandedFeeds(
        call.spark,
        source.roots,
        source.missing_ok,
        source.request_feeds,
        file_retention,
    )


def _build_stream_run(call: Call) -> StreamConfig:
    return StreamConfig(
        call.options.checkpoint,
        timedelta(seconds=call.options.every) if call.options.every else None,
    )


def stream_access_logs(call: Call) -> None:
    """Append requests to the request table as their files land."""
    options = call.options
    table = call.target(ACCESS_LOGS_TABLE)
    loads.stream_access_logs(
        _build_landed_feeds(call),
        table,
        _build_stream_run(call),
        options.window,
        gather=options.gather,
    ).awaitTermination()


def stream_inventory(call: Call) -> None:
    """Append rows to the site inventory as report files land."""
    table = call.target(SITE_INVENTORY_TABLE)
    loads.stream_site_inventory(
        _build_landed_feeds(call),
        table,
        _build_stream_run(call),
        call.inventory_rules(),
    ).awaitTermination()


def stream_unique_requests(call: Call) -> None:
    """Store events from queue messages, deduplicating redeliveries."""
    loads.stream_unique_requests(
        _build_landed_feeds(call),
        call.target(loads.UNIQUE_REQUESTS_TABLE),
        _build_stream_run(call),
    ).awaitTermination()


def stream_sessions(call: Call) -> None:
    """Sessionize cache-tier requests, maintaining one row per open or closed session."""
    sessions.stream_sessions(
        _build_landed_feeds(call),
        call.target(sessions.SESSIONS_TABLE),
        _build_stream_run(call),
    ).awaitTermination()


def open_sessions(call: Call) -> None:
    """Output the streamed sessions that are still open."""
    call.emit(
        sessions.get_open_sessions(
            call.warehouse().existing_table(sessions.SESSIONS_TABLE, call.options.table)
        )
    )


def stream_host_windows(call: Call) -> None:
    """Maintain each host's request volume and error rate over sliding windows."""
    table = call.target(monitors.HOST_WINDOWS_TABLE)
    monitors.stream_host_windows(
        _build_landed_feeds(call), table, _build_stream_run(call)
    ).awaitTermination()


def stream_blocklist(call: Call) -> None:
    """Maintain the blocklist of clients attempting brute-force logins."""
    login_hours_table, blocklist_table = map(
        call.warehouse().table, (monitors.LOGIN_HOURS_TABLE, monitors.BLOCKLIST_TABLE)
    )
    monitors.stream_blocklist(
        _build_landed_feeds(call),
        login_hours_table,
        blocklist_table,
        _build_stream_run(call),
    ).awaitTermination()


_STREAM_OPTIONS = (
    option(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="the stream's progress and state, on shared storage",
    ),
    option(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running, with this pause between batches",
    ),
    option(
        "--files-stay",
        type=int,
        metavar="DAYS",
        help="the feeds are an inbox whose files expire after so long",
    ),
    *FEED_OPTIONS,
)

COMMANDS = (
    (
        stream_access_logs,
        (
            *_STREAM_OPTIONS,
            *TARGET_OPTIONS,
            window_option(WindowMode.EXACT),
            GATHER_OPTION,
        ),
    ),
    (stream_inventory, (*_STREAM_OPTIONS, *TARGET_OPTIONS, *INVENTORY_OPTIONS)),
    (stream_unique_requests, (*_STREAM_OPTIONS, *TARGET_OPTIONS)),
    (stream_sessions, (*_STREAM_OPTIONS, *TARGET_OPTIONS)),
    (open_sessions, (*TARGET_OPTIONS, *OUTPUT_OPTIONS)),
    (stream_host_windows, (*_STREAM_OPTIONS, *TARGET_OPTIONS)),
    (stream_blocklist, (*_STREAM_OPTIONS, *WAREHOUSE_OPTIONS)),
)
