"""Tests for table repair, aggregation and retention jobs. The malformed payloads are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from itertools import permutations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from logweir.duckdb_sql import load_statement
from logweir.inputs import read_input_requests
from logweir.operators.requests import access_log_rows
from logweir.operators.site_reports import site_reports
from logweir.plans import archive, export, installs, maintenance, queries, rollup
from logweir.plans.access_logs import ACCESS_LOGS_TABLE, load_hours, rebuild
from logweir.plans.late_requests import merge_late_requests
from logweir.plans.quarantine import QUARANTINE_TABLE, quarantine
from logweir.sinks.warehouse import Warehouse
from logweir.sources.feeds import (
    ACCESS_MESSAGES,
    APACHE_4GH_LOG,
    CACHE_MESSAGES,
    SITE_MESSAGES,
)
from logweir.sources.landed import AVRO_FORMAT
from tests.building import (
    event,
    list_data_files,
    hours_between,
    local_time,
    count_values,
)
from tests.comparing import assert_matches_sql


def to_local_paths(files: set[str]) -> list[Path]:
    return [Path(urlparse(file).path) for file in sorted(files)]


def test_late_requests_are_merged_once_even_if_identical_to_existing_rows(
    feeds, access_logs
):
    feeds.log("2014-11-20 09:30")
    for day, hour in ((20, 13), (20, 14), (20, 14), (22, 13), (22, 14), (20, 12)):
        feeds.log("2014-11-20 13:30", folder=(2014, 11, day, hour))
    feeds.cached("2014-11-20 17:30", folder=(2014, 11, 21))
    rebuild(feeds.tables(), access_logs)
    initial_files = list_data_files(access_logs)

    assert count_values(merge_late_requests(feeds.tables(), access_logs), "job_id") == {
        "2014112013": 3,
        "2014112017": 1,
    }
    files_after_merge = list_data_files(access_logs)
    assert initial_files < files_after_merge
    assert merge_late_requests(feeds.tables(), access_logs).isEmpty()
    assert list_data_files(access_logs) == files_after_merge


def test_merge_resumes_from_previous_run_even_after_masking(feeds, access_logs):
    for time in ("13:30", "14:30"):
        feeds.log(f"2014-11-20 {time}", folder=(2014, 11, 21, 5), client_ip="192.0.2.7")
    merge_late_requests(
        feeds.tables(missing_ok=False), access_logs, [local_time("2014-11-20 13:00")]
    )
    maintenance.apply_retention(access_logs, "2014-11-01 00:00", "2014-12-01 00:00")
    feeds.log("2014-11-20 13:30", folder=(2014, 11, 21, 6), client_ip="192.0.2.7")
    merge_late_requests(feeds.tables(), access_logs)
    assert count_values(access_logs.read(), "job_id") == {
        "2014112013": 2,
        "2014112014": 1,
    }


def test_merge_interrupted_before_partition_registration_retries_without_duplicates(
    spark, feeds, warehouse, tmp_path
):
    table = Warehouse(spark, warehouse.database, str(tmp_path / "tables")).table(
        ACCESS_LOGS_TABLE
    )
    feeds.log("2014-11-20 13:30", folder=(2014, 11, 20, 14))
    merge_late_requests(feeds.tables(), table)
    spark.sql(f"ALTER TABLE {table.name} DROP PARTITION (job_id = '2014112013')")
    merge_late_requests(feeds.tables(), table)
    assert count_values(table.read(), "job_id") == {"2014112013": 1}


def test_quarantine_preserves_raw_content_and_source_partition(feeds, warehouse):
    table = warehouse.table(QUARANTINE_TABLE)
    feeds.message(
        "2014-11-20 13:00",
        ACCESS_MESSAGES,
        [event("2014-11-20 13:00"), 17, {"dl": "x"}],
    )
    feeds.message("2014-11-20 13:00", SITE_MESSAGES, '{"cut')
    quarantine(feeds.tables(), table)
    quarantine(feeds.tables(), table, [date(2014, 11, 20)])
    with pytest.raises(PySparkException, match="unreadable record"):
        quarantine(feeds.tables(), table, strict=True)
    assert count_values(
        table.read(), "feed", "day", "element_index", "reason", "raw_content"
    ) == {
        ("access_messages", 20, 1, "bad_element", "17"): 1,
        ("access_messages", 20, 2, "missing_time", '{"dl":"x"}'): 1,
        ("site_messages", 19, None, "bad_payload", '{"cut'): 1,
    }


def test_archive_is_idempotent_and_rejects_mismatched_schema(spark, feeds, warehouse):
    table = warehouse.table(archive.ARCHIVE_TABLE)
    feeds.log("2014-11-20 13:00", referrer="", request_time="-")
    feeds.log("2014-11-21 13:00", referrer=None)
    source = feeds.land()
    archive.archive_logs(source, table)
    archive.archive_logs(source, table, [date(2014, 11, 21)])

    partition_dir = (
        feeds.root / APACHE_4GH_LOG.name / "year=2014/month=11/day=20/hour=14"
    )
    spark.sql("SELECT 'only this field' AS client_ip").write.format(AVRO_FORMAT).save(
        str(partition_dir)
    )
    with pytest.raises(Exception, match="hour=14"):
        archive.archive_logs(source, table)
    assert count_values(table.read(), "day", "hour", "referrer") == {
        (20, 13, ""): 1,
        (21, 13, None): 1,
    }


def test_compaction_preserves_all_rows_in_sorted_files_of_bounded_size(
    spark, awkward_dir, warehouse, access_logs
):
    access_logs.append(access_logs.clustered(read_input_requests(spark, awkward_dir)))
    daily_table = warehouse.table(
        replace(
            maintenance.DAILY_ACCESS_LOGS_TABLE, options={"maxRecordsPerFile": "300"}
        )
    )
    for _ in range(2):
        maintenance.compact(access_logs, daily_table)
    assert count_values(daily_table.read().drop("log_day")) == count_values(
        access_logs.read()
    )

    keys_by_file = defaultdict(list)
    for path, account, time in (
        daily_table.read()
        .selectExpr("_metadata.file_path", "account_id", "event_time")
        .collect()
    ):
        keys_by_file[path].append((account is not None, account or "", time))
    assert all(
        keys == sorted(keys) and len(keys) <= 300 for keys in keys_by_file.values()
    )


def test_compaction_summary_matches_daily_request_counts(spark, sample_dir):
    summary_df = queries.compact_access_logs(spark, sample_dir)
    assert min(count_values(summary_df, "file_count")) >= 1
    assert_matches_sql(
        summary_df.drop("file_count"),
        load_statement("daily_request_counts"),
        sample_dir,
    )


def test_compacting_one_day_preserves_previous_day(feeds, warehouse, access_logs):
    feeds.log("2014-11-19 23:10")
    feeds.log("2014-11-19 23:59:30", folder=(2014, 11, 20, 0))
    feeds.log("2014-11-20 00:10")
    load_hours(
        feeds.tables(),
        access_logs,
        hours_between("2014-11-19 23:00", "2014-11-20 01:00"),
    )
    daily_table = warehouse.table(maintenance.DAILY_ACCESS_LOGS_TABLE)
    for day in (19, 20):
        maintenance.compact(access_logs, daily_table, [date(2014, 11, day)])
    assert count_values(daily_table.read(), "day(log_day)") == {19: 2, 20: 1}


def test_compaction_raises_on_row_count_mismatch(
    feeds, warehouse, access_logs, monkeypatch
):
    feeds.log("2014-11-20 13:10")
    rebuild(feeds.tables(), access_logs)
    daily_table = warehouse.table(maintenance.DAILY_ACCESS_LOGS_TABLE)
    monkeypatch.setattr(daily_table, "overwrite", lambda df: None)
    with pytest.raises(maintenance.RowCountMismatchError, match="2014-11-20"):
        maintenance.compact(access_logs, daily_table)


def test_retention_deletes_expired_and_unmasked_files(feeds, access_logs):
    for hour in (10, 11, 12):
        feeds.log(f"2014-11-20 {hour}:10", client_ip="192.0.2.7")
        feeds.log(f"2014-11-20 {hour}:10", client_ip="2001:db8::7")
    rebuild(feeds.tables(), access_logs)
    recent_files = list_data_files(access_logs, "2014112012")
    old_files = list_data_files(access_logs) - recent_files

    maintenance.apply_retention(access_logs, "2014-11-20 11:00", "2014-11-20 12:00")

    assert count_values(access_logs.read(), "job_id", "client_ip") == Counter(
        [
            ("2014112011", "192.0.2.0"),
            ("2014112011", None),
            ("2014112012", "192.0.2.7"),
            ("2014112012", "2001:db8::7"),
        ]
    )
    assert not any(path.exists() for path in to_local_paths(old_files))
    remaining_files = list_data_files(access_logs)
    assert recent_files < remaining_files
    maintenance.apply_retention(access_logs, "2014-11-20 11:00", "2014-11-20 12:00")
    assert list_data_files(access_logs) == remaining_files


def test_export_returns_only_requested_account_lines_in_time_order(feeds, warehouse):
    table = warehouse.table(export.EXPORT_TABLE)
    account = "../it's\t7"
    feeds.cached(
        "2014-11-20 13:00:00.120",
        xid=account,
        ua="a\tb\r\nc",
        dr="",
        dl="/é",
        res_size=5,
    )
    feeds.cached("2014-11-20 09:00", xid=account)
    feeds.cached("2014-11-20 10:00", xid=account + "0")
    feeds.repeat_last(CACHE_MESSAGES, 20)
    feeds.cached("2014-11-20 10:00")
    for lines_per_shard, digits in ((100, 1), (1, 2)):
        export.export_logs(access_log_rows(feeds.tables()), table, lines_per_shard)
        assert {len(shard) for (shard,) in table.partitions()} == {digits}

    lines = [row["line"] for row in export.read_account_lines(table, account).collect()]
    assert lines == [
        "2014-11-20 09:00:00.000" + "\t-" * 8,
        "2014-11-20 13:00:00.120\t-\t-\t/é\t-\t-\t5\t-\ta b  c",
    ]
    exported_text = "".join(
        gzip.decompress(path.read_bytes()).decode()
        for path in to_local_paths(list_data_files(table))
    )
    assert exported_text.count("\n") == 23
    assert exported_text.index(lines[0]) < exported_text.index(lines[1])


def test_shard_files_are_sorted_by_time_within_each_account(
    spark, awkward_dir, warehouse
):
    table = warehouse.table(
        replace(
            export.EXPORT_TABLE,
            options={"compression": "gzip", "maxRecordsPerFile": "100"},
        )
    )
    export.export_logs(read_input_requests(spark, awkward_dir), table)
    times_by_account = defaultdict(list)
    for path in to_local_paths(list_data_files(table)):
        for line in gzip.decompress(path.read_bytes()).splitlines():
            account, time, *_ = line.split(b"\t")
            times_by_account[account].append(time)
    assert max(map(len, times_by_account.values())) > 1000
    assert all(times == sorted(times) for times in times_by_account.values())


def test_rollup_refresh_replaces_only_requested_hours(feeds, warehouse):
    table = warehouse.table(rollup.ROLLUP_TABLE)
    for job_ids in (None, ["2014112010"]):
        for time in ("20 10:10", "20 11:10", "21 10:10"):
            feeds.log(f"2014-11-{time}")
        rollup.refresh_rollup(access_log_rows(feeds.tables()), table, job_ids)
    rollup.refresh_rollup(
        access_log_rows(feeds.tables()).filter("false"), table, ["2014112110"]
    )
    assert count_values(table.read(), "job_id", "requests") == {
        ("2014112010", 2): 1,
        ("2014112011", 1): 1,
    }


@pytest.fixture
def batches(feeds):
    """Return two daily batches; the second has a late report timestamped between two reports in the first."""
    feeds.report("2014-11-20 01:00", (2014, 11, 22), url="a", version="1", theme="old")
    feeds.report(
        "2014-11-22 01:00",
        (2014, 11, 22),
        url="a",
        version="1",
        theme="old",
        plugins={"0": "z", "1": "b"},
    )
    feeds.report("2014-11-22 01:00", (2014, 11, 22), url="b", version="7")
    feeds.report(
        "2014-11-21 01:00",
        (2014, 11, 23),
        url="a",
        version="2",
        theme="old",
        db_name="late",
    )
    feeds.report("2014-11-21 01:00", (2014, 11, 23), version="no url")
    return [
        site_reports(feeds.tables().read_days(SITE_MESSAGES, [date(2014, 11, day)]))
        for day in (22, 23)
    ]


def test_upsert_keeps_latest_report_regardless_of_batch_order(warehouse, batches):
    for index, (first, second) in enumerate(permutations(batches)):
        table = warehouse.versioned_table(
            installs.CURRENT_INSTALLS_TABLE, f"installs_{index}"
        )
        for batch in (first, second, first):
            installs.upsert_installs(table, batch)
        assert count_values(
            table.read(),
            "url",
            "version",
            "database_name",
            "array_join(plugins, ',')",
            "first_seen",
        ) == {
            ("a", "1", None, "b,z", local_time("2014-11-20 01:00")): 1,
            ("b", "7", None, "", local_time("2014-11-22 01:00")): 1,
        }


def test_late_report_splits_existing_validity_period(warehouse, batches):
    history, observations = map(
        warehouse.table,
        (installs.VERSION_HISTORY_TABLE, installs.VERSION_OBSERVATIONS_TABLE),
    )
    for batch in batches:
        installs.update_version_history(history, observations, batch)
    files_before_replay = list_data_files(history) | list_data_files(observations)
    installs.update_version_history(history, observations, batches[0])
    assert (
        list_data_files(history) | list_data_files(observations) == files_before_replay
    )
    report_times = [local_time(f"2014-11-{day} 01:00") for day in (20, 21, 22)]
    assert count_values(
        history.read(), "url", "version", "valid_from", "valid_to", "reports"
    ) == {
        ("a", "1", report_times[0], report_times[1], 1): 1,
        ("a", "2", report_times[1], report_times[2], 1): 1,
        ("a", "1", report_times[2], None, 1): 1,
        ("b", "7", report_times[2], None, 1): 1,
    }


def test_in_order_reports_extend_open_period_without_older_partitions(
    feeds, warehouse, monkeypatch
):
    history, observations = map(
        warehouse.table,
        (installs.VERSION_HISTORY_TABLE, installs.VERSION_OBSERVATIONS_TABLE),
    )
    for day, version in zip(range(20, 25), "12223"):
        feeds.report(
            f"2014-11-{day} 01:00",
            (2014, 12, 1 if day < 23 else 2),
            url="a",
            version=version,
        )
    first, second = (
        site_reports(feeds.tables().read_days(SITE_MESSAGES, [date(2014, 12, day)]))
        for day in (1, 2)
    )
    with monkeypatch.context() as patch:
        # Skip writing observations so the second batch can rely only on the open period.
        patch.setattr(observations, "upsert", lambda df, keys: None)
        installs.update_version_history(history, observations, first)
    closed_period_files = list_data_files(history, "20141121")
    installs.update_version_history(history, observations, second)
    assert list_data_files(history, "20141121") == closed_period_files
    assert set(count_values(history.read(), "version", "reports", "end_day")) == {
        ("1", 1, "20141121"),
        ("2", 3, "20141124"),
        ("3", 1, "open"),
    }
