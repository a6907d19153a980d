"""Test each CLI command against landed feeds and a warehouse directory, as a scheduler would invoke it."""

from __future__ import annotations

import json
import shlex

import pytest

from logweir.cli import main
from logweir.sinks.warehouse import Warehouse
from logweir.sources.feeds import CACHE_MESSAGES, IIS6_LOG
from tests.building import create_df, count_values

ONE_PM = "'2014-11-20 13:00 -0700'"
THREE_PM = "'2014-11-20 15:00 -0700'"


@pytest.fixture(autouse=True)
def landed(feeds):
    for time in ("13:10", "14:10"):
        feeds.cached(
            f"2014-11-20 {time}",
            xid="7",
            fqdn="web",
            uip="192.0.2.7",
            dl="http://a.example/",
        )
    feeds.log("2014-11-20 13:20", IIS6_LOG, folder=(2014, 11, 20, 13))
    feeds.report("2014-11-20 01:00", url="http://a.example", version="4.0")
    # Synthetic malformed payload.
    feeds.message("2014-11-20 13:10", CACHE_MESSAGES, "oops")
    feeds.land()


@pytest.fixture
def run(spark, feeds, tmp_path, capsys):
    """Return a CLI runner. Each call uses an empty catalog, so only files persist between calls."""

    def run_command(command: str, status: int = 0):
        placeholders = {
            "feeds": f"--feeds {feeds.root} --missing-ok",
            "warehouse": f"--database {Warehouse.scratch(spark).database} --warehouse {tmp_path}/warehouse",
            "tmp": tmp_path,
        }
        assert main(shlex.split(command.format(**placeholders))) == status
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


def test_hourly_and_daily_load_commands(run):
    assert len(run("create-tables {warehouse}")["tables"]) == 2
    assert run("load-hour {feeds} {warehouse} --time " + ONE_PM) == {
        "rows_stored": 1,
        "unreadable_records": 1,
    }
    run(
        "load-hour {feeds} {warehouse} --feed-lag iis6_log=0 --time " + ONE_PM, status=1
    )
    assert (
        run(
            "load-hour {feeds} {warehouse} --table other --feed-lag iis6_log=0 --time "
            + ONE_PM
        )["rows_stored"]
        == 2
    )
    assert (
        run(
            "rebuild {feeds} {warehouse} --new-rules --feed-root cache_messages={tmp}/elsewhere"
        )["rows_stored"]
        == 0
    )
    assert (
        run("load-inventory {feeds} {warehouse} --time '2014-11-20 00:00'")[
            "rows_stored"
        ]
        == 1
    )
    run("backfill-inventory {feeds} {warehouse} --lag-days 0", status=1)
    assert (
        run("backfill-inventory {feeds} {warehouse} --table unlagged --lag-days 0")[
            "rows_stored"
        ]
        == 0
    )


def test_failures_exit_with_nonzero_status(run):
    with pytest.raises(SystemExit, match="2"):
        run("load-hour {feeds} {warehouse} --time soon")
    run("load-hour --feeds {tmp}/feeds {warehouse} --time " + ONE_PM, status=1)
    run(
        "load-hour --feeds {tmp}/mistyped --missing-ok {warehouse} --time " + ONE_PM,
        status=1,
    )
    run("load-next-hour {feeds} {warehouse} --cursor {tmp}/none", status=1)
    run("export-logs {warehouse} --requests-table mistyped", status=1)
    run("report traffic_cube {feeds} --parameter colour=red", status=1)
    run("report hourly_traffic_forecast {feeds}", status=1)


def test_incremental_load_and_catch_up_commands(run):
    run("set-cursor --cursor {tmp}/cursor --time " + ONE_PM)
    run(
        "load-next-hour --feeds {tmp}/feeds {warehouse} --cursor {tmp}/cursor --pause 0",
        status=1,
    )
    assert (
        run("load-next-hour {feeds} {warehouse} --cursor {tmp}/cursor")["job_id"]
        == "2014112013"
    )
    assert run(
        f"catch-up {{feeds}} {{warehouse}} --start {ONE_PM} --now {THREE_PM}"
    ) == {"loaded": ["2014112014"]}


def test_backfill_and_reprocessing_commands(spark, feeds, tmp_path, run):
    range_args = f" --start {ONE_PM} --end {THREE_PM}"
    assert run("backfill {feeds} {warehouse} --progress {tmp}/progress" + range_args)[
        "next_hour"
    ] == THREE_PM.strip("'")
    feeds.cached("2014-11-20 13:40")
    feeds.cached("2014-11-20 14:40")
    feeds.land()
    orders = [(1, "2014-11-20 13:00", "2014-11-20 14:00"), (2, "soon", "")]
    create_df(
        spark, orders, "request_id bigint, start_time string, end_time string"
    ).write.parquet(f"{tmp_path}/orders")

    assert "year=2014/month=11/day=19/hour=13" in run(
        "plan-reprocess --orders {tmp}/orders"
    )
    result = run(
        "reprocess {feeds} {warehouse} --orders {tmp}/orders --invalid-orders {tmp}/invalid"
    )
    assert (result["hours"], result["invalid_orders"], result["rows_stored"]) == (
        1,
        1,
        2,
    )
    assert run("verify {feeds} {warehouse}")["differences"] == [
        {"job_id": "2014112014", "stored_rows": 1, "feed_rows": 2, "state": "stale"}
    ]
    assert run("refresh {feeds} {warehouse}" + range_args) == {"loaded": ["2014112014"]}
    run("convert-to-exact-hours {warehouse}")
    assert run("merge-late {feeds} {warehouse}" + range_args) == {"rows_added": 1}
    assert (
        run("show-rules {warehouse}").items()
        >= {"window": "exact", "max_hours_late": 48}.items()
    )
    assert run("run-orders {feeds} {warehouse} --orders {tmp}/orders") == {"invalid": 2}


def test_maintenance_commands(spark, tmp_path, run):
    run("rebuild {feeds} {warehouse}")
    run("quarantine-records {feeds} {warehouse} --day 2014-11-20")
    run("archive-logs {feeds} {warehouse}")
    assert "iis6_log" in run("dedup-logs {feeds} --day 2014-11-20")
    assert "2014112014" not in run(
        f"recover-fields {{feeds}} --start {ONE_PM} --end '2014-11-20 14:00'"
    )
    run("update-installs {feeds} {warehouse} --day 2014-11-19")
    run("compact {warehouse} --day 2014-11-20")
    run("refresh-rollup {warehouse}")
    run(
        "apply-retention {warehouse} --expire-before '2014-11-20 14:00' --mask-before "
        + THREE_PM
    )
    run("export-logs {warehouse}")
    run("fetch-account-log {warehouse} --account 7 --output {tmp}/download")

    expected = {
        "quarantine": 1,
        "current_installs": 1,
        "version_history": 1,
        "daily_access_logs": 2,
        "hourly_traffic": 2,
    }
    assert {
        name: spark.read.orc(f"{tmp_path}/warehouse/{name}").count()
        for name in expected
    } == expected
    assert spark.read.parquet(f"{tmp_path}/warehouse/server_log_archive").count() == 1
    assert count_values(spark.read.text(f"{tmp_path}/download")) == {
        "2014-11-20 14:10:00.000\t192.0.2.0\t-\thttp://a.example/\t-\t-\t-\t-\t-": 1
    }
    create_df(spark, [("7",)], "account_id string").write.parquet(f"{tmp_path}/closed")
    summary = run("erase-accounts {warehouse} --accounts {tmp}/closed")
    assert [
        (counts["rows_before"], counts["rows_after"]) for counts in summary.values()
    ] == [(1, 0), (2, 0), (1, 1)]


@pytest.mark.parametrize(
    ("command", "folder", "rows"),
    [
        ("stream-access-logs", "access_logs", 2),
        ("stream-inventory --files-stay 3", "site_inventory", 1),
        ("stream-unique-requests", "unique_requests", 2),
        ("stream-sessions", "sessions", 2),
        ("stream-host-windows", "host_windows", 4),
        ("stream-blocklist", "login_blocklist", 0),
    ],
)
def test_streaming_commands(spark, tmp_path, run, command, folder, rows):
    run(command + " {feeds} {warehouse} --checkpoint {tmp}/checkpoint")
    assert (
        spark.read.schema("hostname string")
        .orc(f"{tmp_path}/warehouse/{folder}")
        .count()
        == rows
    )
    if folder == "sessions":
        assert run("open-sessions {warehouse}").count("a.example") == 1


def test_reports_read_from_feeds_or_table_time_range(spark, tmp_path, run):
    assert "missing_feed_folders start end" in run("list-reports")
    assert "a.example" in run("report cache_hit_ratio {feeds}")
    run("rebuild {feeds} {warehouse}")
    range_args = f" --start '2014-11-20 14:00' --end {THREE_PM}"
    run(
        "report account_daily_usage {warehouse} --requests-table access_logs --output {tmp}/usage"
        + range_args
    )
    assert count_values(
        spark.read.parquet(f"{tmp_path}/usage"), "account_id", "requests"
    ) == {("7", 1): 1}
    run("report approx_site_visitors {warehouse} --requests-table access_logs --keep")
    assert count_values(
        spark.read.orc(f"{tmp_path}/warehouse/visitor_sketches"), "site"
    ) == {"a.example": 1}
