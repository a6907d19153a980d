"""Test hourly request loads and daily site report loads. All malformed payloads are synthetic."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from logweir.operators.windows import WindowMode
from logweir.periods import ZONE_SETTING
from logweir.plans.access_logs import ACCESS_LOGS_TABLE, load_hour, load_hours, rebuild
from logweir.plans.inventory import (
    SITE_INVENTORY_TABLE,
    InventoryRules,
    load_day,
    load_every_day,
)
from logweir.plans.loading import LoadReport
from logweir.session import temporary_settings
from logweir.sources import FeedTables, MissingFolderError
from logweir.sources.feeds import (
    ACCESS_MESSAGES,
    CACHE_MESSAGES,
    IIS6_LOG,
    SERVER_LOGS,
    SITE_MESSAGES,
)
from tests.building import event, list_data_files, hours_between, count_values

ONE_PM = "2014-11-20 13:00 -0700"
MIDNIGHT = "2014-12-01 00:00 -0700"


def test_load_hour_reads_all_six_feeds_and_counts_unreadable_records(
    feeds, access_logs
):
    for feed in SERVER_LOGS:
        feeds.log("2014-11-20 13:30", feed)
    feeds.repeat_last(IIS6_LOG)
    feeds.cached("2014-11-20 13:30", prnm="cache")
    feeds.cached("2014-11-20 15:30", prnm="another hour")
    feeds.message(
        "2014-11-20 13:30",
        ACCESS_MESSAGES,
        [event("2014-11-20 13:30", prnm="web"), "stray"],
    )
    feeds.message("2014-11-20 13:30", CACHE_MESSAGES, '{"cut')
    feeds.log("2014-11-20 13:30", request_time="13:30:00")
    feeds.log("2014-11-20 13:30", folder=(2014, 11, 20, 14))

    report = load_hour(
        feeds.land(missing_ok=False), access_logs, "2014-11-20 20:00 +0000"
    )

    assert report == LoadReport(rows_stored=7, unreadable_records=3)
    assert access_logs.partitions() == {("2014112013",)}
    expected = {
        "2gh-linux": 1,
        "4gh-linux": 1,
        "2gh-windows": 2,
        "4gh-windows": 1,
        "cache": 1,
        "web": 1,
    }
    assert count_values(access_logs.read(), "product") == expected
    assert all(path.endswith(".orc") for path in list_data_files(access_logs))


@pytest.mark.parametrize(
    ("window", "early"),
    [(WindowMode.TRUNCATED, {"12:59:00.001"}), (WindowMode.EXACT, set())],
)
def test_rows_are_partitioned_by_load_hour(feeds, access_logs, window, early):
    for time in (
        "12:59:00.000",
        "12:59:00.001",
        "13:00:00.000",
        "13:59:59.999",
        "14:00:00.000",
    ):
        feeds.cached(f"2014-11-20 {time}", dl=time)
    load_hour(feeds.tables(), access_logs, ONE_PM, window)
    expected_times = {"13:00:00.000", "13:59:59.999", *early}
    assert count_values(access_logs.read(), "uri_request", "job_id") == {
        (time, "2014112013"): 1 for time in expected_times
    }


def test_loads_use_configured_time_zone(spark, feeds, warehouse, access_logs):
    feeds.log("2014-11-21 00:10")
    for time in ("18:28:00Z", "18:30:00Z", "19:29:00Z", "19:30:00Z"):
        feeds.cached("2014-11-21 00:10", event_time_iso8601=f"2014-11-20T{time}")
    rebuilt_table = warehouse.table(ACCESS_LOGS_TABLE, "rebuilt")
    with temporary_settings(spark, {ZONE_SETTING: "+05:30"}):
        load_hour(feeds.tables(), access_logs, "2014-11-20 18:30 +0000")
        rebuild(feeds.tables(), rebuilt_table)
    assert count_values(access_logs.read(), "job_id") == {"2014112100": 3}
    assert count_values(rebuilt_table.read(), "job_id") == {
        "2014112100": 3,
        "2014112101": 1,
    }


def test_load_overwrites_only_its_partition_even_with_empty_input(feeds, access_logs):
    feeds.cached("2014-11-20 12:59:30")
    source = feeds.tables()
    load_hour(source, access_logs, "2014-11-20 12:00")
    noon_files = list_data_files(access_logs)
    for _ in range(2):
        load_hour(source, access_logs, ONE_PM)
    assert count_values(access_logs.read(), "job_id") == {
        "2014112012": 1,
        "2014112013": 1,
    }

    load_hour(
        FeedTables(source.spark, source.data_dir, True, SERVER_LOGS),
        access_logs,
        ONE_PM,
    )
    assert list_data_files(access_logs) == noon_files
    assert access_logs.partitions() == {("2014112012",)}


def test_failed_load_writes_no_partitions(feeds, access_logs):
    feeds.cached("2014-11-20 13:30")
    feeds.message("2014-11-20 13:30", CACHE_MESSAGES, "oops")
    with pytest.raises(ValueError):
        load_hour(feeds.tables(), access_logs, "yesterday")
    with pytest.raises(MissingFolderError):
        load_hour(feeds.tables(missing_ok=False), access_logs, ONE_PM)
    with pytest.raises(PySparkException, match="cache_messages: bad_payload"):
        load_hour(feeds.tables(), access_logs, ONE_PM, strict=True)
    assert access_logs.partitions() == set()


def test_feeds_without_readable_records_load_zero_rows(feeds, access_logs):
    assert (
        rebuild(feeds.land(), access_logs)
        == load_hour(feeds.land(), access_logs, ONE_PM)
        == LoadReport(0, 0)
    )
    feeds.message("2014-11-20 13:30", CACHE_MESSAGES, "oops")
    hours = hours_between("2014-11-20 12:00", "2014-11-20 15:00")
    assert load_hours(feeds.land(), access_logs, hours) == LoadReport(
        rows_stored=0, unreadable_records=1
    )


@pytest.mark.parametrize("window", WindowMode)
def test_bulk_load_matches_individual_hourly_loads(
    spark, awkward_dir, warehouse, access_logs, window
):
    source = FeedTables(spark, awkward_dir, missing_ok=True)
    hours = hours_between("2014-11-30 23:00", "2014-12-01 02:00")
    for hour in hours:
        load_hour(source, access_logs, hour, window)
    bulk_table = warehouse.table(ACCESS_LOGS_TABLE, "together")
    load_hours(source, bulk_table, hours, window)
    assert len(bulk_table.partitions()) == len(hours)
    assert count_values(bulk_table.read()) == count_values(access_logs.read())


def test_rebuild_overwrites_entire_table(feeds, access_logs):
    feeds.cached("2014-11-20 12:59:30")
    load_hour(feeds.tables(), access_logs, ONE_PM)
    rebuild(feeds.tables(), access_logs, new_rules=True)
    assert count_values(access_logs.read(), "job_id") == {"2014112012": 1}


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, warehouse, access_logs
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    class FlakyFeedTables(FeedTables):
        def read(self, feed, periods=None):
            df = super().read(feed, periods)
            return df.mapInArrow(fail_first_attempt, df.schema)

    retry_table = warehouse.table(ACCESS_LOGS_TABLE, "shaken")
    report = load_hour(
        FlakyFeedTables(spark, awkward_dir, missing_ok=True), retry_table, ONE_PM
    )
    assert report == load_hour(
        FeedTables(spark, awkward_dir, missing_ok=True), access_logs, ONE_PM
    )
    assert count_values(retry_table.read()) == count_values(access_logs.read())


@pytest.fixture
def inventory(warehouse):
    return warehouse.table(SITE_INVENTORY_TABLE)


def test_load_day_reads_previous_day_directory(feeds, inventory):
    for time in (
        "11-30 23:00:00.000",
        "11-30 23:00:00.001",
        "12-01 23:59:59.999",
        "12-02 00:00:00.000",
    ):
        feeds.report(f"2014-{time}", (2014, 11, 30), url=time, plugins={"4": "seo"})
    feeds.report("2014-12-01 01:00", (2014, 12, 1), url="in the next folder")
    feeds.message("2014-12-01 01:00", SITE_MESSAGES, "oops")
    source = feeds.land(missing_ok=False)
    for _ in range(2):
        assert load_day(source, inventory, MIDNIGHT) == LoadReport(
            rows_stored=2, unreadable_records=1
        )
    assert count_values(
        inventory.read(), "url", "plugins_map['4'].pname", "job_id"
    ) == {
        ("11-30 23:00:00.001", "seo", "20141201"): 1,
        ("12-01 23:59:59.999", "seo", "20141201"): 1,
    }
    with pytest.raises(MissingFolderError):
        load_day(source, inventory, "2014-12-05 00:00")


def test_exact_window_partitions_reports_by_event_date(feeds, warehouse, inventory):
    scans = {
        19: ("20 00:00", "20 22:59"),
        20: ("20 23:00", "20 23:30", "21 00:00"),
        21: ("21 23:59:59.999",),
    }
    for day, times in scans.items():
        for time in times:
            feeds.report(f"2014-11-{time}", (2014, 11, day), url=time)
    rules = InventoryRules(window=WindowMode.EXACT)
    bulk_table = warehouse.table(SITE_INVENTORY_TABLE, "together")
    for day in (19, 20, 21, 22):
        load_day(feeds.tables(), inventory, f"2014-11-{day} 00:00", rules)
    load_every_day(feeds.tables(), bulk_table, rules)
    expected = {
        (time, f"201411{time[:2]}"): 1 for times in scans.values() for time in times
    }
    assert (
        count_values(inventory.read(), "url", "job_id")
        == count_values(bulk_table.read(), "url", "job_id")
        == expected
    )


def test_reload_drops_partition_when_day_becomes_empty(feeds, inventory):
    feeds.report("2014-11-30 01:00", plugins=[])
    feeds.report("2014-12-01 01:00", plugins=[])
    load_every_day(feeds.tables(), inventory, InventoryRules(keep_empty=True))
    load_day(feeds.tables(), inventory, MIDNIGHT)
    assert inventory.partitions() == {("20141130",)}
    load_every_day(feeds.tables(), inventory)
    assert inventory.partitions() == set()


def test_bulk_load_matches_individual_daily_loads(
    spark, awkward_dir, warehouse, inventory
):
    source = FeedTables(spark, awkward_dir)
    for day in ("2014-12-01", "2014-11-20"):
        load_day(source, inventory, f"{day} 00:00")
    bulk_table = warehouse.table(SITE_INVENTORY_TABLE, "together")
    load_every_day(source, bulk_table)
    matching_days_df = bulk_table.read().filter("job_id IN ('20141120', '20141201')")
    assert len(inventory.partitions()) == 2
    assert count_values(matching_days_df, "to_json(struct(*))") == count_values(
        inventory.read(), "to_json(struct(*))"
    )
