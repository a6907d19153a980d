"""Tests for streaming queries that are stopped and restarted between file deliveries."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logweir.files import SharedPath
from logweir.periods import HOUR, ZONE_SETTING
from logweir.plans.access_logs import load_hour
from logweir.plans.inventory import SITE_INVENTORY_TABLE
from logweir.plans.maintenance import DAILY_ACCESS_LOGS_TABLE, apply_retention, compact
from logweir.plans.rules import RuleMismatchError
from logweir.session import temporary_settings
from logweir.sources.feeds import ACCESS_MESSAGES, CACHE_MESSAGES, IIS6_LOG, IIS7_LOG
from logweir.streaming import loads, monitors, sessions
from logweir.streaming.running import StreamConfig, local_time_window
from tests.building import event, list_data_files, create_df, local_time, count_values


@pytest.fixture
def run(tmp_path: Path) -> StreamConfig:
    return StreamConfig(str(tmp_path / "checkpoint"))


@pytest.fixture
def stopping_after(monkeypatch):
    """Return a context manager that fails a stream right after a method's first call, before the batch commits."""

    @contextmanager
    def inject_failure(target, method_name: str):
        original_method = getattr(target, method_name)

        def call_and_raise(*args):
            original_method(*args)
            raise InterruptedError("stopped before the commit")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped before the commit"
        ):
            patch.setattr(target, method_name, call_and_raise)
            yield

    return inject_failure


def test_restart_ingests_only_new_files_including_late_arrivals(
    spark, feeds, access_logs, run
):
    feeds.cached("2014-11-30 12:59:30")
    feeds.cached("2014-11-30 12:59:30", folder=(2014, 12, 1))
    loads.stream_access_logs(feeds.land(), access_logs, run)
    feeds.cached("2014-11-30 12:59:30")
    feeds.log("2014-11-01 03:10", IIS6_LOG)
    for _ in range(2):
        loads.stream_access_logs(feeds.land(), access_logs, run)
    assert count_values(spark.table(access_logs.name), "job_id") == {
        "2014113012": 2,
        "2014110103": 1,
    }

    with pytest.raises(ValueError, match="only be continued"):
        loads.stream_access_logs(
            feeds.land(), access_logs, StreamConfig(f"{run.checkpoint}-new")
        )
    with pytest.raises(RuleMismatchError):
        load_hour(feeds.land(), access_logs, "2014-11-30 12:00")


def test_retention_applies_to_partially_written_batch_and_later_arrivals(
    feeds, warehouse, access_logs, run, stopping_after
):
    def ingest():
        for day in (19, 20, 21):
            feeds.cached(f"2014-11-{day} 13:10", uip="192.0.2.7")
        loads.stream_access_logs(feeds.land(), access_logs, run)

    with stopping_after(SharedPath, "move_child"):
        ingest()
    apply_retention(access_logs, "2014-11-20 00:00", "2014-11-21 00:00")
    ingest()
    daily_table = warehouse.table(DAILY_ACCESS_LOGS_TABLE)
    compact(access_logs, daily_table)
    assert count_values(daily_table.read(), "day(log_day)", "client_ip") == {
        (20, "192.0.2.0"): 2,
        (21, "192.0.2.7"): 2,
    }


def test_max_files_splits_backlog_into_micro_batches(feeds, warehouse, run):
    table = warehouse.table(SITE_INVENTORY_TABLE)
    for day in (20, 21, 22):
        feeds.report(f"2014-11-{day} 01:00")
    query = loads.stream_site_inventory(feeds.land(), table, run, max_files=2)
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 1]
    assert table.read().count() == 3


def test_running_stream_ingests_files_as_they_land(feeds, warehouse, run):
    table = warehouse.table(SITE_INVENTORY_TABLE)
    query = loads.stream_site_inventory(
        feeds.land(), table, StreamConfig(run.checkpoint, timedelta(seconds=1))
    )
    try:
        for day in ("12-01", "11-20"):
            query.processAllAvailable()
            feeds.report(f"2014-{day} 01:00", plugins=[{"0": "seo"}, {"0": "zip"}])
            feeds.land()
        query.processAllAvailable()
    finally:
        query.stop()
    assert count_values(table.read(), "job_id") == {"20141201": 2, "20141120": 2}


def test_deduplicates_messages_but_keeps_identical_payloads_and_events(
    feeds, warehouse, run
):
    table = warehouse.table(loads.UNIQUE_REQUESTS_TABLE)
    time = "2014-11-20 00:00"
    request = event("2014-11-20 00:00")
    feeds.message("2014-11-20 23:59:59", CACHE_MESSAGES, request, message_id=1)
    for message_ids in ((1, 1), (1, 2)):
        for message_id in message_ids:
            feeds.message(
                time, ACCESS_MESSAGES, [request, None, request], message_id=message_id
            )
        loads.stream_unique_requests(feeds.land(), table, run)
    assert count_values(table.read(), "feed", "message_id", "element_index") == {
        ("cache_messages", 1, 0): 1,
        **{
            ("access_messages", message_id, index): 1
            for message_id in (1, 2)
            for index in (0, 2)
        },
    }


def test_late_messages_are_written_exactly_once(feeds, warehouse, run, stopping_after):
    table = warehouse.table(loads.UNIQUE_REQUESTS_TABLE)

    def ingest(*days: int) -> None:
        for day in days:
            feeds.message(
                f"2014-11-{day} 12:00",
                CACHE_MESSAGES,
                event(f"2014-11-{day} 12:00"),
                message_id=day,
            )
        loads.stream_unique_requests(feeds.land(), table, run)

    with stopping_after(table, "append"):
        ingest(11, 28)
    ingest(10, 11)
    assert count_values(table.read(), "message_id") == {10: 1, 11: 1, 28: 1}


def test_late_request_merges_two_sessions(feeds, warehouse, run, stopping_after):
    table = warehouse.table(sessions.SESSIONS_TABLE)

    def ingest(*times: str) -> None:
        for time in times:
            feeds.cached(
                f"2014-11-{time}", dl="http://a.example/", uip="192.0.2.7", res_size=10
            )
        sessions.stream_sessions(feeds.land(), table, run)

    ingest("20 00:00", "20 01:00", "20 01:30:00.001", "25 23:59")
    latest_partition_files = list_data_files(table, "2014112523")
    with stopping_after(table, "overwrite"):
        ingest("20 00:30")
    ingest()
    closed_sessions = {
        (local_time("2014-11-20 00:00"), local_time("2014-11-20 01:00"), 3, 30): 1,
        (
            local_time("2014-11-20 01:30:00.001"),
            local_time("2014-11-20 01:30:00.001"),
            1,
            10,
        ): 1,
    }
    open_sessions = {
        (local_time("2014-11-25 23:59"), local_time("2014-11-25 23:59"), 1, 10): 1
    }
    columns = ("session_start", "session_end", "requests", "total_bytes")
    assert count_values(table.read(), *columns) == closed_sessions | open_sessions
    assert count_values(sessions.get_open_sessions(table), *columns) == open_sessions
    assert list_data_files(table, "2014112523") == latest_partition_files


def test_lagging_feed_is_counted_once_when_batch_is_replayed(
    feeds, warehouse, run, stopping_after
):
    table = warehouse.table(monitors.HOST_WINDOWS_TABLE)
    feeds.log("2014-11-20 00:04:59", server_name="web", status=200)
    feeds.log("2014-11-23 12:30", server_name="ahead")
    feeds.log("2030-01-01 00:00", folder=(2014, 11, 20, 0), server_name="wrong clock")
    monitors.stream_host_windows(feeds.land(), table, run)
    other_partition_files = list_data_files(table) - list_data_files(
        table, "2014112000"
    )
    feeds.log("2014-11-20 00:05", IIS7_LOG, server_name="web", status=503)
    with stopping_after(table, "apply"):
        monitors.stream_host_windows(feeds.land(), table, run)
    monitors.stream_host_windows(feeds.land(), table, run)

    assert other_partition_files < list_data_files(table)
    assert count_values(
        table.read().filter("hostname != 'ahead'"),
        "window_start",
        "requests",
        "error_rate",
    ) == {
        (local_time("2014-11-19 23:55"), 1, 0.0): 1,
        (local_time("2014-11-20 00:00"), 2, 0.5): 1,
        (local_time("2014-11-20 00:05"), 1, 1.0): 1,
    }


def test_hourly_windows_align_to_local_time_with_half_hour_offset(spark):
    df = create_df(spark, [(local_time("2014-11-20 13:10"),)], "event_time timestamp")
    with temporary_settings(spark, {ZONE_SETTING: "+05:30"}):
        assert count_values(
            df.select(local_time_window(HOUR, HOUR)), "window.start"
        ) == {local_time("2014-11-20 12:30"): 1}


def test_login_attempts_accumulate_across_batches_sites_and_feeds(
    feeds, warehouse, run, stopping_after
):
    login_hours, blocklist = map(
        warehouse.table, (monitors.LOGIN_HOURS_TABLE, monitors.BLOCKLIST_TABLE)
    )
    log_fields = {
        "uri_stem": "b.example/wp-login.php",
        "uri_query": "",
        "method": "POST",
        "client_ip": "192.0.2.7",
    }

    def ingest(*times: str) -> set:
        for time in times:
            feeds.cached(
                f"2014-11-{time}",
                dl="http://a.example/wp-login.php",
                http_method="POST",
                uip="192.0.2.7",
            )
            feeds.log(f"2014-11-{time}", **log_fields)
        monitors.stream_blocklist(feeds.land(), login_hours, blocklist, run)
        return set(count_values(blocklist.read().drop("shard")))

    entry = (
        "192.0.2.7",
        local_time("2014-11-20 15:00"),
        1,
        10,
        local_time("2014-11-21 16:00"),
    )
    assert ingest(*["20 09:59:59"] * 4, *["20 15:00"] * 5) == {entry}
    blocklist_files = list_data_files(blocklist)
    assert (
        ingest("24 12:00") == {entry} and list_data_files(blocklist) == blocklist_files
    )
    with stopping_after(blocklist, "apply"):
        ingest("20 09:00", "20 10:00", "20 15:30")
    assert ingest() == {("192.0.2.7", local_time("2014-11-20 09:00"), 2, 22, entry[-1])}
