"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import DataFrame

from logweir.inputs import read_input_requests
from logweir.operators.groups import sort_with_salt, top_n_per_group, with_share
from logweir.operators.requests import access_log_rows, on_time_requests
from logweir.plans.access_logs import ACCESS_LOGS_TABLE, load_hour, load_hours, rebuild
from logweir.plans.inventory import SITE_INVENTORY_TABLE, load_day
from logweir.plans.queries import dedup_server_logs
from logweir.plans.repair import repaired_requests
from logweir.session import temporary_settings
from logweir.sources import FeedTables
from logweir.sources.feeds import CACHE_MESSAGES, MESSAGE_FEEDS, SERVER_LOGS
from tests.building import event, hours_between, local_time, count_values
from tests.explaining import get_plan_operators, get_query_plan


@pytest.fixture
def written_by(warehouse, monkeypatch):
    """Return a helper that runs a load and captures the first DataFrame passed to the table's `overwrite`."""

    def capture_write(load_fn, source, spec, *args) -> DataFrame:
        table, written_dfs = warehouse.table(spec), []
        original_overwrite = table.overwrite
        monkeypatch.setattr(
            table,
            "overwrite",
            lambda df: (written_dfs.append(df), original_overwrite(df)),
        )
        load_fn(source, table, *args)
        return written_dfs[0]

    return capture_write


def test_hourly_and_daily_loads_prune_partitions_and_avoid_shuffles_and_python_udfs(
    feeds, written_by
):
    for time in (
        "2014-11-19 13:00",
        "2014-11-20 13:00",
        "2014-11-20 14:00",
        "2014-11-21 13:00",
    ):
        for feed in SERVER_LOGS:
            feeds.log(time, feed)
        for feed in MESSAGE_FEEDS:
            feeds.message(time, feed, event(time))
    source = feeds.land()
    hourly_df = written_by(load_hour, source, ACCESS_LOGS_TABLE, "2014-11-20 13:00")
    daily_df = written_by(load_day, source, SITE_INVENTORY_TABLE, "2014-11-20 00:00")

    assert {
        re.search(r"/feeds/(.*)/", path)[1]
        for path in [*hourly_df.inputFiles(), *daily_df.inputFiles()]
    } == {
        "access_messages/year=2014/month=11/day=20",
        "cache_messages/year=2014/month=11/day=20",
        "apache_2gh_log/year=2014/month=11/day=20/hour=13",
        "apache_4gh_log/year=2014/month=11/day=20/hour=13",
        "iis6_log/year=2014/month=11/day=19/hour=13",
        "iis7_log/year=2014/month=11/day=20/hour=13",
        "site_messages/year=2014/month=11/day=19",
    }
    for df in (hourly_df, daily_df):
        assert not [
            name
            for name in get_plan_operators(df)
            if re.search("Exchange|Python|Arrow", name)
        ]


def test_rebuild_scans_each_feed_once_and_shuffles_once(spark, awkward_dir, written_by):
    operators = get_plan_operators(
        written_by(rebuild, FeedTables(spark, awkward_dir), ACCESS_LOGS_TABLE)
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (6, 1)


def test_deduplication_scans_each_log_once_without_sorting(spark, sample_dir):
    operators = get_plan_operators(dedup_server_logs(spark, sample_dir))
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("Sort"),
    ) == (4, 1, 0)


@pytest.mark.parametrize(("gather", "shuffles"), [(True, 1), (False, 0)])
def test_range_load_shuffles_only_to_consolidate_output_files(
    feeds, written_by, gather, shuffles
):
    feeds.log("2014-11-20 13:10")
    feeds.cached("2014-11-20 14:10")
    source = feeds.land()
    hours = hours_between("2014-11-20 13:00", "2014-11-20 15:00")
    for load_fn, args in ((rebuild, []), (load_hours, [hours])):
        df = written_by(
            partial(load_fn, gather=gather), source, ACCESS_LOGS_TABLE, *args
        )
        assert get_plan_operators(df).count("Exchange") == shuffles
        assert count_values(df, "job_id") == {"2014112013": 1, "2014112014": 1}


def test_report_reads_and_decodes_only_required_columns(spark, sample_dir):
    plan = get_query_plan(read_input_requests(spark, sample_dir, "hostname"))
    assert "server_name" in plan and "fqdn" in plan
    assert not re.search("user_agent|uri_stem|residual|res_size", plan)


def test_filter_on_decoded_columns_does_not_reparse_payload(spark, sample_dir):
    requests_df = on_time_requests([CACHE_MESSAGES], FeedTables(spark, sample_dir).read)
    assert (
        get_query_plan(
            requests_df.filter("response_code = 200 AND hostname IS NOT NULL")
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize("decode", [access_log_rows, repaired_requests])
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, decode):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(decode(FeedTables(spark, sample_dir)), "codegen"),
    )
    assert max(map(int, method_sizes)) < 8000


def test_partition_range_filters_are_pushed_down_to_parquet(spark, sample_dir):
    plan = get_query_plan(
        FeedTables(spark, sample_dir).read(
            CACHE_MESSAGES, [local_time("2014-11-20 13:00")]
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(day,20\)", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr(
        "id % 3 AS key", "id AS member", "id + 1 AS amount"
    )
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_query_plan(top_n_per_group(df, ["key"], "member", "amount", 3)),
    )


def test_skewed_key_is_distributed_across_tasks(spark):
    skewed_df = spark.range(90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id + 1 AS amount"
    )
    large_input_settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with temporary_settings(spark, large_input_settings):
        for result_df in (
            with_share(skewed_df, ["key"], "amount"),
            sort_with_salt(skewed_df, "key"),
        ):
            rows_per_task = Counter(
                row[-1]
                for row in count_values(
                    result_df, "*", "spark_partition_id()"
                ).elements()
            )
            assert rows_per_task.total() == 90_000
            assert max(rows_per_task.values()) < 10_000
