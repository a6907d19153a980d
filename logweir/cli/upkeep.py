"""CLI commands that verify, repair, aggregate and apply retention to warehouse tables."""

from __future__ import annotations

from dataclasses import asdict

from logweir.cli.arguments import (
    DAYS_OPTION,
    FEED_OPTIONS,
    GATHER_OPTION,
    OUTPUT_OPTIONS,
    STRICT_OPTION,
    TARGET_OPTIONS,
    WAREHOUSE_OPTIONS,
    Call,
    CommandResult,
    hour_range_options,
    option,
    time_option,
    window_option,
)
from logweir.operators.site_reports import site_reports
from logweir.operators.windows import WindowMode
from logweir.periods import hour_job_id
from logweir.plans import (
    archive,
    erasure,
    export,
    installs,
    late_requests,
    maintenance,
    migration,
    quarantine,
    rollup,
)
from logweir.plans.access_logs import ACCESS_LOGS_TABLE, in_hours
from logweir.plans.repair import repaired_requests
from logweir.plans.rules import TableRules
from logweir.plans.verify import compare_with_feeds, reload_outdated
from logweir.sinks.table import Table
from logweir.sources.feeds import SITE_MESSAGES


def _get_requests_table(call: Call) -> Table:
    return call.warehouse().existing_table(
        ACCESS_LOGS_TABLE, call.options.requests_table
    )


def verify(call: Call) -> CommandResult:
    """List the hourly partitions that are out of sync with the source feeds."""
    comparison_df = compare_with_feeds(
        call.source(), _get_requests_table(call), call.hours(), call.options.window
    )
    return {
        "differences": [
            row.asDict()
            for row in sorted(comparison_df.filter("state != 'current'").collect())
        ]
    }


def refresh(call: Call) -> CommandResult:
    """Reload stale or missing hourly partitions."""
    reloaded_hours = reload_outdated(
        call.source(), call.target(ACCESS_LOGS_TABLE), call.hours(), call.options.window
    )
    return {"loaded": [hour_job_id(hour) for hour in reloaded_hours]}


def merge_late(call: Call) -> CommandResult:
    """Merge late-arriving requests into their event-time partitions."""
    table = call.target(ACCESS_LOGS_TABLE)
    added_df = late_requests.merge_late_requests(
        call.source(), table, call.hours(), call.options.max_hours_late
    )
    return {"rows_added": added_df.count()}


def quarantine_records(call: Call) -> None:
    """Write unparseable records to the quarantine table."""
    table = call.target(quarantine.QUARANTINE_TABLE)
    quarantine.quarantine(call.source(), table, call.options.days, call.options.strict)


def archive_logs(call: Call) -> None:
    """Copy the Avro server logs, with all their fields, into a columnar archive."""
    archive.archive_logs(
        call.source(),
        call.target(archive.ARCHIVE_TABLE),
        call.options.days,
        call.options.gather,
    )


def dedup_logs(call: Call) -> None:
    """Output the server logs, deduplicating lines that a collector delivered more than once."""
    call.emit(
        archive.deduplicate_entries(
            archive.read_log_entries(call.source(), call.options.days)
        )
    )


def recover_fields(call: Call) -> None:
    """Output requests with the URLs, user agents and processing times that the standard mapping drops."""
    call.emit(repaired_requests(call.source(), call.hours()))


def compact(call: Call) -> None:
    """Compact hourly partitions into daily partitions, sorted for lookups by account."""
    maintenance.compact(
        _get_requests_table(call),
        call.target(maintenance.DAILY_ACCESS_LOGS_TABLE),
        call.options.days,
    )


def apply_retention(call: Call) -> None:
    """Drop expired hourly partitions and mask client IP addresses in those before the masking cutoff."""
    maintenance.apply_retention(
        _get_requests_table(call), call.options.expire_before, call.options.mask_before
    )


def show_rules(call: Call) -> CommandResult:
    """Print the request table's window, offset, feed lags, merge horizon and retention cutoffs."""
    return asdict(TableRules.of(_get_requests_table(call)))


def convert_to_exact_hours(call: Call) -> None:
    """Migrate a request table from truncated windows to exact hours, without reading the feeds."""
    migration.convert_to_exact_hours(_get_requests_table(call))


def erase_accounts(call: Call) -> CommandResult:
    """Permanently erase accounts from the request table, and from the daily table and archive if they exist."""
    accounts_df = call.spark.read.parquet(call.options.accounts)
    warehouse = call.warehouse()
    optional_specs = (maintenance.DAILY_ACCESS_LOGS_TABLE, "account_id"), (
        archive.ARCHIVE_TABLE,
        archive.ACCOUNT_FIELD,
    )
    existing_tables = [
        (warehouse.table(spec), column)
        for spec, column in optional_specs
        if warehouse.has_table(spec.name)
    ]
    summary = {}
    for table, column in [(_get_requests_table(call), "account_id"), *existing_tables]:
        rows_before = table.read_all().count()
        partitions = erasure.erase_accounts(table, accounts_df, column)
        summary[table.spec.name] = {
            "partitions": partitions,
            "rows_before": rows_before,
            "rows_after": table.read().count(),
        }
    return summary


def refresh_rollup(call: Call) -> None:
    """Aggregate traffic and errors by hour, product and host."""
    hours = call.hours()
    job_ids = None if hours is None else [hour_job_id(hour) for hour in hours]
    rollup.refresh_rollup(
        _get_requests_table(call).read(), call.target(rollup.ROLLUP_TABLE), job_ids
    )


def export_logs(call: Call) -> None:
    """Overwrite the customer log export."""
    requests_df = _get_requests_table(call).read().filter(in_hours(call.hours()))
    export.export_logs(requests_df, call.target(export.EXPORT_TABLE))


def fetch_account_log(call: Call) -> None:
    """Write one account's exported log lines to compressed text files in time order."""
    lines_df = export.read_account_lines(
        call.warehouse().existing_table(export.EXPORT_TABLE), call.options.account
    )
    lines_df.select("line").write.text(call.options.output, compression="gzip")


def update_installs(call: Call) -> None:
    """Upsert site reports into the current installs table and update each install's version history."""
    reports_df = site_reports(call.source().read_days(SITE_MESSAGES, call.options.days))
    warehouse = call.warehouse()
    installs.upsert_installs(
        warehouse.versioned_table(installs.CURRENT_INSTALLS_TABLE), reports_df
    )
    history_table = warehouse.table(installs.VERSION_HISTORY_TABLE)
    installs.update_version_history(
        history_table, warehouse.table(installs.VERSION_OBSERVATIONS_TABLE), reports_df
    )


_REQUESTS_TABLE_OPTION = option(
    "--requests-table",
    metavar="TABLE",
    help=f"the stored requests (default: {ACCESS_LOGS_TABLE.name})",
)
_HOUR_RANGE_OPTIONS = hour_range_options(required=False)
_WINDOW_OPTION = window_option(WindowMode.TRUNCATED)
_LATENESS_OPTION = option(
    "--max-hours-late",
    type=int,
    default=late_requests.MAX_HOURS_LATE,
    help="default: %(default)s",
)
_RETENTION_OPTIONS = (
    time_option("--expire-before", "the first hour that is kept"),
    time_option("--mask-before", "the first hour that keeps its client addresses"),
)
_ACCOUNTS_OPTION = option(
    "--accounts", required=True, metavar="PATH", help="Parquet rows with an account_id"
)
_DOWNLOAD_OPTIONS = (
    option("--account", required=True, help="the account's id"),
    option(
        "--output", required=True, metavar="FOLDER", help="a new folder for the files"
    ),
)

COMMANDS = (
    (
        verify,
        (
            *_HOUR_RANGE_OPTIONS,
            *FEED_OPTIONS,
            *WAREHOUSE_OPTIONS,
            _REQUESTS_TABLE_OPTION,
            _WINDOW_OPTION,
        ),
    ),
    (refresh, (*_HOUR_RANGE_OPTIONS, *FEED_OPTIONS, *TARGET_OPTIONS, _WINDOW_OPTION)),
    (
        merge_late,
        (*_HOUR_RANGE_OPTIONS, *FEED_OPTIONS, *TARGET_OPTIONS, _LATENESS_OPTION),
    ),
    (quarantine_records, (DAYS_OPTION, *FEED_OPTIONS, *TARGET_OPTIONS, STRICT_OPTION)),
    (archive_logs, (DAYS_OPTION, *FEED_OPTIONS, *TARGET_OPTIONS, GATHER_OPTION)),
    (dedup_logs, (DAYS_OPTION, *FEED_OPTIONS, *OUTPUT_OPTIONS)),
    (recover_fields, (*_HOUR_RANGE_OPTIONS, *FEED_OPTIONS, *OUTPUT_OPTIONS)),
    (compact, (DAYS_OPTION, _REQUESTS_TABLE_OPTION, *TARGET_OPTIONS)),
    (
        apply_retention,
        (*_RETENTION_OPTIONS, _REQUESTS_TABLE_OPTION, *WAREHOUSE_OPTIONS),
    ),
    (show_rules, (_REQUESTS_TABLE_OPTION, *WAREHOUSE_OPTIONS)),
    (convert_to_exact_hours, (_REQUESTS_TABLE_OPTION, *WAREHOUSE_OPTIONS)),
    (erase_accounts, (_ACCOUNTS_OPTION, _REQUESTS_TABLE_OPTION, *WAREHOUSE_OPTIONS)),
    (refresh_rollup, (*_HOUR_RANGE_OPTIONS, _REQUESTS_TABLE_OPTION, *TARGET_OPTIONS)),
    (export_logs, (*_HOUR_RANGE_OPTIONS, _REQUESTS_TABLE_OPTION, *TARGET_OPTIONS)),
    (fetch_account_log, (*_DOWNLOAD_OPTIONS, *WAREHOUSE_OPTIONS)),
    (update_installs, (DAYS_OPTION, *FEED_OPTIONS, *WAREHOUSE_OPTIONS)),
)
