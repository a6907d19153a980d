"""Persisted table rules keep loads, merges, retention, erasure and migration from undoing each other."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from logweir.operators.windows import WindowMode
from logweir.periods import ZONE_SETTING
from logweir.plans import archive, erasure
from logweir.plans.access_logs import (
    ACCESS_LOGS_TABLE,
    catch_up,
    load_hour,
    load_hours,
    rebuild,
)
from logweir.plans.inventory import (
    SITE_INVENTORY_TABLE,
    InventoryRules,
    load_day,
    load_every_day,
)
from logweir.plans.late_requests import merge_late_requests
from logweir.plans.maintenance import DAILY_ACCESS_LOGS_TABLE, apply_retention, compact
from logweir.plans.migration import convert_to_exact_hours
from logweir.plans.rules import RuleMismatchError, TableRules
from logweir.plans.verify import compare_with_feeds, reload_outdated
from logweir.session import temporary_settings
from logweir.sinks.warehouse import Warehouse
from logweir.sources import FeedTables
from logweir.sources.feeds import CACHE_MESSAGES, IIS6_LOG
from logweir.streaming.loads import stream_site_inventory
from logweir.streaming.running import StreamConfig
from tests.building import (
    list_data_files,
    create_df,
    hours_between,
    local_time,
    count_values,
)

ONE_PM = "2014-11-20 13:00"


def stop(*_):
    raise InterruptedError


def test_repeated_maintenance_does_not_lose_unmask_or_duplicate_rows(
    feeds, warehouse, access_logs
):
    daily_table = warehouse.table(DAILY_ACCESS_LOGS_TABLE)
    for day in (19, 20, 21):
        feeds.log(f"2014-11-{day} 13:10", client_ip="192.0.2.7")
        feeds.log(
            f"2014-11-{day} 13:20", folder=(2014, 11, day + 1, 5), client_ip="192.0.2.7"
        )
    rebuild(feeds.tables(), access_logs)
    compact(access_logs, daily_table)
    snapshots = []
    for days_with_new_data in ((19, 20), ()):
        merge_late_requests(feeds.tables(), access_logs)
        apply_retention(access_logs, "2014-11-20 00:00", "2014-11-21 00:00")
        for day in days_with_new_data:
            feeds.cached(f"2014-11-{day} 13:59:30", uip="192.0.2.8")
        assert reload_outdated(feeds.tables(), access_logs) == [
            local_time(ONE_PM)
        ] * bool(days_with_new_data)
        compact(access_logs, daily_table)
        snapshots.append(
            (
                list_data_files(access_logs),
                count_values(daily_table.read(), "job_id", "client_ip"),
            )
        )

    assert snapshots[0] == snapshots[1]
    assert snapshots[0][1] == {
        ("2014112013", "192.0.2.0"): 3,
        ("2014112113", "192.0.2.7"): 2,
    }
    assert count_values(compare_with_feeds(feeds.tables(), access_logs), "state") == {
        "current": 2
    }
    assert [
        load_hour(feeds.tables(), access_logs, f"2014-11-{day} 13:00").rows_stored
        for day in (19, 20)
    ] == [0, 3]


def test_mismatched_rules_are_rejected_even_in_a_new_catalog(spark, feeds, tmp_path):
    def open_table():
        return Warehouse(
            spark, Warehouse.scratch(spark).database, str(tmp_path / "tables")
        ).table(ACCESS_LOGS_TABLE)

    feeds.cached("2014-11-20 13:59:30")
    source = feeds.tables()
    load_hour(source, open_table(), ONE_PM)
    table = open_table()
    initial_files = list_data_files(table)
    zero_lag_source = FeedTables(
        spark, source.data_dir, True, [replace(IIS6_LOG, lag_days=0)]
    )
    with pytest.raises(RuleMismatchError, match="window"):
        load_hour(source, table, ONE_PM, WindowMode.EXACT)
    for exact_window_job in (rebuild, merge_late_requests):
        with pytest.raises(RuleMismatchError, match="window"):
            exact_window_job(source, table)
    with pytest.raises(RuleMismatchError, match="lag of iis6_log"):
        load_hour(zero_lag_source, table, ONE_PM)
    with temporary_settings(spark, {ZONE_SETTING: "+01:00"}), pytest.raises(
        RuleMismatchError, match="offset"
    ):
        load_hour(source, table, ONE_PM)
    assert list_data_files(table) == initial_files

    catch_up(source, table, ONE_PM, "2014-11-20 15:00")
    assert count_values(table.read(), "job_id") == {"2014112013": 1, "2014112014": 1}


def test_inventory_rejects_mismatched_window_lag_or_load_mode(
    feeds, warehouse, tmp_path
):
    feeds.report("2014-11-30 23:30", (2014, 11, 30), plugins=["seo"])
    source = feeds.land()
    table = warehouse.table(SITE_INVENTORY_TABLE)
    midnight = "2014-12-01 00:00"
    assert load_day(source, table, midnight).rows_stored == 1
    initial_files = list_data_files(table)
    with pytest.raises(RuleMismatchError, match="window"):
        load_every_day(source, table, InventoryRules(window=WindowMode.EXACT))
    with pytest.raises(RuleMismatchError, match="lag of site_messages"):
        load_day(source, table, "2014-11-30 00:00", InventoryRules(lag_days=0))
    with pytest.raises(RuleMismatchError, match="way of filling"):
        stream_site_inventory(source, table, StreamConfig(str(tmp_path / "progress")))
    assert list_data_files(table) == initial_files


def test_conversion_to_exact_hours_recovers_from_interruption(
    feeds, access_logs, monkeypatch
):
    feeds.cached("2014-11-20 21:59:30")
    feeds.repeat_last(CACHE_MESSAGES)
    feeds.log("2014-11-20 23:59:30", folder=(2014, 11, 21, 0))
    feeds.log("2014-11-21 00:10")
    feeds.log("2014-11-21 01:59:30")
    load_hours(
        feeds.tables(),
        access_logs,
        hours_between("2014-11-20 21:00", "2014-11-21 03:00"),
    )
    untouched_files = list_data_files(access_logs, "2014112021") | list_data_files(
        access_logs, "2014112101"
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(access_logs, "replace", stop)
        convert_to_exact_hours(access_logs)
    assert TableRules.of(access_logs).window == "truncated"
    for _ in range(2):
        convert_to_exact_hours(access_logs)

    expected = {"2014112021": 2, "2014112023": 1, "2014112100": 1, "2014112101": 1}
    assert count_values(
        access_logs.read(), "job_id"
    ) == expected and access_logs.partitions() == set(zip(expected))
    assert (
        untouched_files < list_data_files(access_logs)
        and TableRules.of(access_logs).window == "exact"
    )


def test_account_erasure_persists_after_interruption_and_reload(
    spark, feeds, warehouse, access_logs, monkeypatch
):
    for day, account in (
        (19, "gone"),
        (20, "gone"),
        (20, None),
        (20, "GONE"),
        (21, "stays"),
    ):
        feeds.log(f"2014-11-{day} 13:10", customer_id=account)
    source = feeds.tables()
    archive_table = warehouse.table(archive.ARCHIVE_TABLE)
    closed_accounts_df = create_df(
        spark, zip(["gone", "gone", None, "unknown"]), "account_id string"
    )

    for table, load, column in (
        (access_logs, rebuild, "account_id"),
        (archive_table, archive.archive_logs, "customer_id"),
    ):
        load(source, table)
        initial_files = list_data_files(table)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(table, "drop_partitions", stop)
            erasure.erase_accounts(table, closed_accounts_df, column)
        assert [
            erasure.erase_accounts(table, closed_accounts_df.limit(0), column)
            for _ in range(2)
        ] == [1, 0]
        assert (
            len(list_data_files(table) & initial_files) == 1
            and len(table.partitions()) == 2
        )
        load(source, table)
        assert count_values(table.read(), column) == Counter([None, "GONE", "stays"])
