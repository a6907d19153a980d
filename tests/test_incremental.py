"""Test incremental loads: scheduled runs, backfills, catch-ups, reload orders and refreshes."""

from __future__ import annotations

from pathlib import Path

import pytest

from logweir.plans.access_logs import catch_up, load_hours
from logweir.plans.incremental import HourFailedError, backfill, load_next_hour
from logweir.plans.reprocess import (
    ORDER_OUTCOMES_TABLE,
    ORDER_PROGRESS_TABLE,
    reload_order_hours,
    run_orders,
)
from logweir.plans.verify import compare_with_feeds, reload_outdated
from logweir.sinks.cursor import Cursor, CursorBusyError, CursorError
from logweir.sources import LandedFeeds, MissingFolderError
from logweir.sources.feeds import CACHE_MESSAGES
from tests.building import (
    list_data_files,
    create_df,
    hours_between,
    local_time,
    count_values,
)


@pytest.fixture
def cursor(spark, tmp_path):
    return Cursor(spark, str(tmp_path / "cursor"))


@pytest.fixture
def cache_only(spark, feeds):
    """Return a source with only the cache feed, so a load requires just one landed directory."""
    return LandedFeeds(spark, str(feeds.root), request_feeds=[CACHE_MESSAGES])


def test_each_run_loads_one_hour_even_if_empty(feeds, access_logs, cursor):
    feeds.cached("2014-11-30 23:30")
    feeds.cached("2014-12-01 01:30")
    source = feeds.land()
    Path(cursor.path).write_text("2014-12-01 06:45 +0000\n")
    runs = [load_next_hour(source, access_logs, cursor) for _ in range(2)]
    assert [(run.hour, run.report.rows_stored) for run in runs] == [
        (local_time("2014-11-30 23:00"), 1),
        (local_time("2014-12-01 00:00"), 0),
    ]
    assert Path(cursor.path).read_text() == "2014-12-01 01:00 -0700\n"


def test_cursor_file_can_be_edited_manually(cursor):
    cursor.save("2014-11-20 13:00")
    Path(cursor.path).write_text("2014-11-21 09:00\n")
    assert cursor.next_hour() == local_time("2014-11-21 09:00")


@pytest.mark.parametrize("content", [None, "", "\n", "tomorrow"])
def test_missing_or_invalid_cursor_raises_without_loading(
    feeds, access_logs, cursor, content
):
    if content is not None:
        Path(cursor.path).write_text(content)
    with pytest.raises(CursorError):
        load_next_hour(feeds.land(), access_logs, cursor)
    assert access_logs.partitions() == set()


def test_cursor_lock_rejects_concurrent_runs(spark, feeds, access_logs, cursor):
    cursor.save("2014-11-20 13:00")
    with Cursor(spark, cursor.path).held():
        for _ in range(2):
            with pytest.raises(CursorBusyError):
                load_next_hour(feeds.land(), access_logs, cursor)
    assert load_next_hour(feeds.land(), access_logs, cursor).succeeded


def test_hourly_load_fails_after_seven_attempts(cache_only, access_logs, cursor):
    cursor.save("2014-11-20 13:00")
    failures = []
    run = load_next_hour(
        cache_only, access_logs, cursor, pause_seconds=0, on_failure=failures.append
    )
    assert [failure.attempts for failure in failures] == [1, 2, 3, 4, 5, 6, 7]
    assert cursor.next_hour() == local_time("2014-11-20 13:00")
    with pytest.raises(HourFailedError, match="2014112013 failed 7 times"):
        run.raise_if_failed()


def test_retry_loads_late_arriving_directory(feeds, cache_only, access_logs, cursor):
    cursor.save("2014-11-20 13:00")
    feeds.cached("2014-11-20 13:30")
    run = load_next_hour(
        cache_only,
        access_logs,
        cursor,
        pause_seconds=0,
        on_failure=lambda _: feeds.land(),
    )
    assert (run.attempts, run.report.rows_stored) == (2, 1)


def test_rerun_after_interrupted_cursor_save_is_idempotent(
    spark, feeds, access_logs, cursor
):
    class FailingCursor(Cursor):
        def save(self, position):
            raise InterruptedError

    cursor.save("2014-11-20 13:00")
    feeds.cached("2014-11-20 13:30")
    source = feeds.land()
    with pytest.raises(InterruptedError):
        load_next_hour(source, access_logs, FailingCursor(spark, cursor.path))
    assert load_next_hour(source, access_logs, cursor).hour == local_time(
        "2014-11-20 13:00"
    )
    assert count_values(access_logs.read(), "job_id") == {"2014112013": 1}


def test_backfill_resumes_from_failed_day(feeds, cache_only, access_logs, cursor):
    for time in ("11-29 09:30", "11-29 10:10", "12-01 05:20", "12-01 06:10"):
        feeds.cached(f"2014-{time}")
    feeds.land()
    with pytest.raises(CursorError):
        backfill(cache_only, access_logs, cursor, "2014-12-01 05:01")
    with pytest.raises(MissingFolderError):
        backfill(
            cache_only,
            access_logs,
            cursor,
            "2014-12-01 05:01",
            start="2014-11-29 10:20",
            days_per_commit=1,
        )
    assert cursor.next_hour() == local_time("2014-11-30 00:00")
    committed_files = list_data_files(access_logs)

    feeds.cached("2014-11-30 12:30")
    feeds.land()
    backfill(cache_only, access_logs, cursor, "2014-12-01 05:01")
    assert count_values(access_logs.read(), "job_id") == {
        "2014112910": 1,
        "2014113012": 1,
        "2014120105": 1,
    }
    assert list_data_files(access_logs, "2014112910") == committed_files
    assert backfill(cache_only, access_logs, cursor, "2014-12-01 05:01") == []


def test_catch_up_loads_only_missing_completed_hours(feeds, access_logs):
    for hour in (10, 11, 12, 13):
        feeds.cached(f"2014-11-20 {hour}:10")
    load_hours(feeds.land(), access_logs, [local_time("2014-11-20 11:00")])
    existing_files = list_data_files(access_logs)
    feeds.cached("2014-11-20 11:20")
    source = feeds.land()

    loaded_hours = catch_up(
        source, access_logs, "2014-11-20 10:00", now="2014-11-20 13:59"
    )
    assert loaded_hours == [
        local_time("2014-11-20 10:00"),
        local_time("2014-11-20 12:00"),
    ]
    assert list_data_files(access_logs, "2014112011") == existing_files
    assert (
        catch_up(source, access_logs, "2014-11-20 10:00", now="2014-11-20 13:59") == []
    )


def test_reloads_requested_hours_once_and_reports_invalid_orders(
    spark, feeds, access_logs
):
    for _ in range(2):
        load_hours(
            feeds.land(),
            access_logs,
            hours_between("2014-11-20 10:00", "2014-11-20 13:00"),
        )
        for hour in (10, 11, 12):
            feeds.cached(f"2014-11-20 {hour}:10")
    out_of_range_files = list_data_files(access_logs, "2014112012")
    ranges = [
        (1, "2014-11-20 10:30", "2014-11-20 11:01"),
        (2, "2014-11-20 11:00", "2014-11-20 12:00"),
        (3, "", None),
    ]
    orders_df = create_df(
        spark, ranges, "request_id bigint, start_time string, end_time string"
    )

    result = reload_order_hours(feeds.land(), access_logs, orders_df)

    assert count_values(access_logs.read(), "job_id") == {
        "2014112010": 2,
        "2014112011": 2,
        "2014112012": 1,
    }
    assert list_data_files(access_logs, "2014112012") == out_of_range_files
    assert count_values(result.invalid_orders, "request_id") == {3: 1}


def test_large_range_order_loads_only_hours_with_source_directories(
    spark, feeds, access_logs
):
    feeds.log("2014-11-20 13:10")
    ranges = [(1, "1000-01-01 00:00", "9000-01-01 00:00")]
    orders_df = create_df(
        spark, ranges, "request_id bigint, start_time string, end_time string"
    )
    with pytest.raises(MissingFolderError):
        reload_order_hours(feeds.land(missing_ok=False), access_logs, orders_df)
    result = reload_order_hours(feeds.land(), access_logs, orders_df)
    assert (result.hours, result.report.rows_stored) == (
        [local_time("2014-11-20 13:00")],
        1,
    )


def test_order_resumes_from_failed_hour(
    spark, feeds, cache_only, warehouse, access_logs
):
    state_tables = [
        warehouse.versioned_table(spec)
        for spec in (ORDER_PROGRESS_TABLE, ORDER_OUTCOMES_TABLE)
    ]
    ranges = [
        (1, "2014-11-20 22:30", "2024-01-01 00:00", "ops"),
        (2, "2014-11-22 00:00", "2014-11-22 02:00", ""),
    ]
    orders_df = create_df(
        spark,
        ranges,
        "request_id bigint, start_time string, end_time string, notify string",
    )

    def land_and_run_orders(*times: str) -> set:
        for time in times:
            feeds.cached(f"2014-11-{time}")
        feeds.land()
        run_orders(cache_only, access_logs, orders_df, *state_tables)
        return set(
            count_values(
                state_tables[1].read(),
                "status",
                "hours_loaded",
                "rows_loaded",
                "failed_job_id",
            )
        )

    assert land_and_run_orders("20 22:10", "22 01:10") == {
        ("failed", 2, 1, "2014112100"),
        ("invalid", 0, 0, None),
    }
    committed_files = list_data_files(access_logs)
    assert land_and_run_orders("21 05:10") == {
        ("failed", 50, 3, "2014112300"),
        ("invalid", 0, 0, None),
    }
    assert list_data_files(access_logs, "2014112022") == committed_files


def test_reconciliation_detects_orphaned_stale_and_missing_partitions(
    feeds, access_logs
):
    hours = hours_between("2014-11-20 09:00", "2014-11-20 14:00")
    for hour in (10, 11, 12):
        feeds.cached(f"2014-11-20 {hour}:10", dl="x")
    load_hours(feeds.land(), access_logs, hours)
    noon_df = access_logs.read().filter("job_id = '2014112012'")
    access_logs.append(noon_df.replace("2014112012", "2014112009"))
    access_logs.overwrite(
        noon_df.withColumns(
            {"uri_request": noon_df["referrer"], "referrer": noon_df["uri_request"]}
        )
    )
    feeds.cached("2014-11-20 11:20")
    feeds.cached("2014-11-20 13:20")
    source = feeds.land()

    assert set(count_values(compare_with_feeds(source, access_logs))) == {
        ("2014112009", 1, 0, "orphaned"),
        ("2014112010", 1, 1, "current"),
        ("2014112011", 1, 2, "stale"),
        ("2014112012", 1, 1, "stale"),
        ("2014112013", 0, 1, "missing"),
    }
    assert reload_outdated(source, access_logs, hours) == hours[2:]
    assert count_values(compare_with_feeds(source, access_logs, hours), "state") == {
        "orphaned": 1,
        "current": 4,
    }
