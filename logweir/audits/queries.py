"""Entry points for running the audits on a feed directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.audits import content, filing, senders
from logweir.inputs import InputSource, get_feed_source, read_input_requests
from logweir.operators.columns import union_all
from logweir.operators.requests import request_records
from logweir.operators.site_reports import site_records
from logweir.sources.feeds import REQUEST_FEEDS, REQUEST_MESSAGES, SITE_MESSAGES, Feed


def _read_request_records(
    spark: SparkSession,
    data: InputSource,
    *columns: str,
    feeds: Sequence[Feed] = REQUEST_FEEDS,
) -> DataFrame:
    return request_records(feeds, get_feed_source(spark, data).read, columns)


def _read_site_records(
    spark: SparkSession, data: InputSource, *columns: str
) -> DataFrame:
    return site_records(get_feed_source(spark, data).read(SITE_MESSAGES), columns)


def misfiled_requests(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count requests that landed in the wrong folder, by offset in hours."""
    return filing.find_misfiled_requests(
        _read_request_records(spark, data, "account_id")
    )


def load_reconciliation(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count every request feed record as loaded, misfiled or rejected."""
    return filing.reconcile_requests(_read_request_records(spark, data))


def site_report_reconciliation(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count site messages loaded into the inventory, and excluded messages by reason."""
    return filing.reconcile_site_reports(_read_site_records(spark, data, "plugins"))


def feed_folder_lag(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compare each feed's observed lag between folder and event dates with its configured lag."""
    return filing.compute_folder_lag(
        union_all([_read_request_records(spark, data), _read_site_records(spark, data)])
    )


def hour_overlap_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count requests that the hourly load's minute-truncated window includes early or duplicates."""
    return filing.compute_hour_overlap(_read_request_records(spark, data))


def missing_feed_folders(
    spark: SparkSession,
    data: InputSource,
    start: str = "2014-11-18 00:00 -0700",
    end: str = "2014-12-02 00:00 -0700",
) -> DataFrame:
    """List hours that would fail to load because an input folder is missing."""
    return filing.missing_folders(get_feed_source(spark, data), start, end)


def feed_volume_drops(
    spark: SparkSession,
    data: InputSource,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Compare each feed's hourly request volume with its baseline to detect partially delivered folders."""
    return filing.detect_volume_drops(get_feed_source(spark, data), start, end)


def message_delivery_lag(spark: SparkSession, data: InputSource) -> DataFrame:
    """Measure event-to-queue latency to determine how long a load should wait for late data."""
    return filing.compute_delivery_lag(
        _read_request_records(spark, data, feeds=REQUEST_MESSAGES)
    )


def host_clock_errors(spark: SparkSession, data: InputSource) -> DataFrame:
    """List hosts whose clock runs ahead or was reset, with the affected time range."""
    return senders.detect_clock_errors(_read_request_records(spark, data, "hostname"))


def repeated_message_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count queue redeliveries and sender retries per day."""
    return senders.count_duplicate_messages(get_feed_source(spark, data))


def json_key_census(spark: SparkSession, data: InputSource) -> DataFrame:
    """Profile the keys and value types of each message feed to detect schema drift."""
    return content.profile_json_keys(get_feed_source(spark, data))


def number_cast_audit(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the JSON values that integer casts preserve, truncate or convert to null."""
    return content.audit_numeric_casts(get_feed_source(spark, data))


def access_logs_column_profile(spark: SparkSession, data: InputSource) -> DataFrame:
    """Profile the completeness and cardinality of each request column by product to detect broken mappings."""
    return content.profile_columns(read_input_requests(spark, data))
