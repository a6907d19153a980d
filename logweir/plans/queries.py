"""Dry runs of the jobs against a directory of feeds.

Each query runs the real job against new scratch tables under ``spark.checkpoint.dir`` and returns the stored result.
This previews a job's output without modifying the warehouse. The default timestamps are examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    element_at,
    inline,
    lit,
    split,
    struct,
    zeroifnull,
)

from logweir.functions.times import parse_process_timestamp
from logweir.inputs import read_input_requests, read_input_site_reports
from logweir.operators.site_reports import site_reports, with_sorted_plugin_entries
from logweir.operators.windows import WindowMode
from logweir.periods import hours_from, parse_process_time
from logweir.plans import (
    access_logs,
    archive,
    export,
    installs,
    inventory,
    maintenance,
    rollup,
)
from logweir.plans.late_requests import merge_late_requests
from logweir.plans.quarantine import QUARANTINE_TABLE, quarantine
from logweir.plans.repair import repaired_requests
from logweir.plans.reprocess import plan_orders
from logweir.scratch import materialize
from logweir.sinks.table import Table
from logweir.sinks.warehouse import Warehouse
from logweir.sources import open_feeds
from logweir.sources.feeds import DAY_LEVELS, SITE_MESSAGES
from logweir.sources.tables import read_reload_orders_from_dir


def create_scratch_access_logs(spark: SparkSession) -> Table:
    """Create an empty ``access_logs`` table in scratch space."""
    return Warehouse.scratch(spark).table(access_logs.ACCESS_LOGS_TABLE)


def create_scratch_site_inventory(spark: SparkSession) -> Table:
    """Create an empty site inventory table in scratch space."""
    return Warehouse.scratch(spark).table(inventory.SITE_INVENTORY_TABLE)


def _rebuild_access_logs(spark: SparkSession, data_dir: str) -> Table:
    table = create_scratch_access_logs(spark)
    access_logs.rebuild(open_feeds(spark, data_dir), table)
    return table


def _summarize_events(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def _count_rows_per_hour(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("job_id").agg(count("*").alias(count_column))


def access_logs_hourly(
    spark: SparkSession,
    data_dir: str,
    process_time: str = "2014-11-20 13:00 -0700",
    window: WindowMode = WindowMode.EXACT,
) -> DataFrame:
    """Load one hour of the six request feeds and return the stored rows."""
    table = create_scratch_access_logs(spark)
    access_logs.load_hour(open_feeds(spark, data_dir), table, process_time, window)
    return table.read()


def backfill_hours(
    spark: SparkSession,
    data_dir: str,
    start: str = "2014-11-18 00:00 -0700",
    end: str = "2014-12-02 00:00 -0700",
    window: WindowMode = WindowMode.EXACT,
) -> DataFrame:
    """Backfill a range of hours in one job and return each stored hour's row count and event time range."""
    table = create_scratch_access_logs(spark)
    hours = hours_from(parse_process_time(start), parse_process_time(end))
    access_logs.load_hours(open_feeds(spark, data_dir), table, hours, window)
    return _summarize_events(table.read_all(), "job_id")


def incremental_catch_up(
    spark: SparkSession,
    data_dir: str,
    start: str = "2014-11-18 00:00 -0700",
    run_times: tuple[str, ...] = ("2014-11-25 00:10 -0700", "2014-12-02 00:10 -0700"),
    window: WindowMode = WindowMode.TRUNCATED,
) -> DataFrame:
    """Catch up a new table at each of ``run_times`` and return each hour's row count and event time range."""
    table = create_scratch_access_logs(spark)
    for run_time in run_times:
        access_logs.catch_up(
            open_feeds(spark, data_dir), table, start, run_time, window
        )
    return _summarize_events(table.read_all(), "job_id")


def access_logs_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``access_logs`` with exact hourly windows and return all rows."""
    return _rebuild_access_logs(spark, data_dir).read_all()


def access_logs_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition directory and row count for each hour of a rebuilt ``access_logs`` table."""
    partition_dir = element_at(split("_metadata.file_path", "/"), -2)
    stored = (
        _rebuild_access_logs(spark, data_dir)
        .read_all()
        .select("job_id", partition_dir.alias("folder"))
    )
    return stored.groupBy("job_id", "folder").agg(count("*").alias("row_count"))


def access_logs_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog metadata and non-null count for each column of a rebuilt ``access_logs`` table."""
    table = _rebuild_access_logs(spark, data_dir)
    column_profiles = [
        struct(
            lit(column.name).alias("column_name"),
            lit(column.dataType).alias("data_type"),
            lit(column.isPartition).alias("is_partition"),
            lit(bool(column.description)).alias("has_comment"),
            count(column.name).alias("filled"),
        )
        for column in spark.catalog.listColumns(table.name)
    ]
    return (
        table.read_all()
        .agg(array(*column_profiles).alias("described"))
        .select(inline("described"))
    )


def site_inventory_daily(
    spark: SparkSession,
    data_dir: str,
    process_time: str = "2014-11-20 00:00 -0700",
    rules: inventory.InventoryRules = inventory.InventoryRules(window=WindowMode.EXACT),
) -> DataFrame:
    """Load one day of the site inventory and return the stored rows, with plugin maps as sorted entries."""
    table = create_scratch_site_inventory(spark)
    inventory.load_day(open_feeds(spark, data_dir), table, process_time, rules)
    return with_sorted_plugin_entries(table.read())


def site_inventory_same_day_load(
    spark: SparkSession, data_dir: str, process_time: str = "2014-11-30 23:00 -0700"
) -> DataFrame:
    """Load one nightly scan under its start date, with no lag and an exact window, keeping reports with no plugins."""
    rules = inventory.InventoryRules(
        lag_days=0, window=WindowMode.EXACT, keep_empty=True
    )
    return site_inventory_daily(spark, data_dir, process_time, rules)


def site_inventory_every_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full site inventory and return the stored rows, with plugin maps as sorted entries."""
    table = create_scratch_site_inventory(spark)
    inventory.load_every_day(open_feeds(spark, data_dir), table)
    return with_sorted_plugin_entries(table.read())


def stored_plugin_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the nested plugin maps of the stored site inventory into one row per entry."""
    return site_inventory_every_day(spark, data_dir).select(
        "job_id", "url", "event_time", inline("plugins_map")
    )


def reprocess_folder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the reload orders and expand them into hours and their source folders."""
    return plan_orders(read_reload_orders_from_dir(spark, data_dir))


def reload_order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reload order's parsed start and end times and the number of requests in its hours."""
    orders = read_reload_orders_from_dir(spark, data_dir)
    hourly_counts = (
        read_input_requests(spark, data_dir, "event_time").groupBy("job_id").count()
    )
    sizes = (
        plan_orders(orders)
        .join(hourly_counts, "job_id")
        .groupBy("request_id")
        .agg(F.sum("count").alias("requests"))
    )
    return orders.join(sizes, "request_id", "left").select(
        "request_id",
        parse_process_timestamp("start_time").alias("starts_at"),
        parse_process_timestamp("end_time").alias("ends_at"),
        zeroifnull("requests").alias("requests"),
    )


def recover_lost_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with the URLs, user agents and processing times that the standard mapping drops."""
    return repaired_requests(open_feeds(spark, data_dir))


def server_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the four server logs in columnar format and return the entries with all their fields."""
    table = Warehouse.scratch(spark).table(archive.ARCHIVE_TABLE)
    archive.archive_logs(open_feeds(spark, data_dir), table)
    return table.read().select(*archive.ENTRY_COLUMNS)


def dedup_server_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate server log entries that a collector delivered more than once."""
    return archive.deduplicate_entries(
        archive.read_log_entries(open_feeds(spark, data_dir))
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable records and return the origin and rejection reason of each."""
    table = Warehouse.scratch(spark).table(QUARANTINE_TABLE)
    quarantine(open_feeds(spark, data_dir), table)
    return table.read().select(
        "feed", "message_id", "element_index", "record_uniq", "reason", "raw_time"
    )


def merge_misfiled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly row counts of a rebuilt table before and after merging late-arriving requests."""
    table = _rebuild_access_logs(spark, data_dir)
    before = materialize(_count_rows_per_hour(table.read_all(), "rows_before"))
    added = _count_rows_per_hour(
        merge_late_requests(open_feeds(spark, data_dir), table), "rows_added"
    )
    after = _count_rows_per_hour(table.read_all(), "rows_after")
    return before.join(added, "job_id", "full").join(after, "job_id", "right").fillna(0)


def compact_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a rebuilt table and return each day's row, hour and file counts and event time range."""
    daily = Warehouse.scratch(spark).table(maintenance.DAILY_ACCESS_LOGS_TABLE)
    maintenance.compact(_rebuild_access_logs(spark, data_dir), daily)
    partial_stats = _summarize_events(
        daily.read().withColumn("file", col("_metadata.file_path")),
        "log_day",
        "job_id",
        "file",
    )
    return partial_stats.groupBy("log_day").agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("job_id").alias("hour_count"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        count_distinct("file").alias("file_count"),
    )


def expire_and_mask_access_logs(
    spark: SparkSession,
    data_dir: str,
    expire_before: str = "2014-11-20 00:00 -0700",
    mask_before: str = "2014-11-25 00:00 -0700",
) -> DataFrame:
    """Return a rebuilt table after dropping expired hours and masking client IPs before ``mask_before``."""
    table = _rebuild_access_logs(spark, data_dir)
    maintenance.apply_retention(table, expire_before, mask_before)
    return table.read_all()


def export_account_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every account's log lines and read them back from the compressed files."""
    table = Warehouse.scratch(spark).table(export.EXPORT_TABLE)
    export.export_logs(
        materialize(
            read_input_requests(spark, data_dir, "account_id", *export.LINE_FIELDS)
        ),
        table,
    )
    return export.read_exported_lines(table)


def hourly_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the rollup of traffic and errors by hour, product and host."""
    table = Warehouse.scratch(spark).table(rollup.ROLLUP_TABLE)
    rollup.refresh_rollup(
        read_input_requests(spark, data_dir, *rollup.ROLLUP_INPUT_COLUMNS), table
    )
    return table.read().drop("job_day")


def site_current_upsert(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: tuple[int, int, int] = (2014, 11, 25),
) -> DataFrame:
    """Upsert site reports in two batches, split by folder date, and return the latest state of each blog install."""
    table = Warehouse.scratch(spark).versioned_table(installs.CURRENT_INSTALLS_TABLE)
    messages = open_feeds(spark, data_dir).read(SITE_MESSAGES)
    is_first_batch = array(*DAY_LEVELS) < lit(list(second_batch_from))
    for batch in (messages.filter(is_first_batch), messages.filter(~is_first_batch)):
        installs.upsert_installs(table, site_reports(batch))
    return table.read()


def site_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the validity periods of each install's version, theme and database host."""
    warehouse = Warehouse.scratch(spark)
    history = warehouse.table(installs.VERSION_HISTORY_TABLE)
    observations = warehouse.table(installs.VERSION_OBSERVATIONS_TABLE)
    installs.update_version_history(
        history,
        observations,
        read_input_site_reports(spark, data_dir, "url", *installs.TRACKED_COLUMNS),
    )
    return history.read().drop("last_report", "end_day")
