"""Audits that check whether records arrive on time and in the partition folders the loads read."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    lit,
    median,
    min_by,
    size,
    struct,
    when,
    zeroifnull,
)

from logweir.functions.folders import folder_path, folder_start
from logweir.functions.plugins import plugin_elements
from logweir.functions.times import (
    date_of_hour,
    hour_label,
    hour_number,
    hour_of_day,
    hour_start,
    local_date,
    millis_between,
)
from logweir.operators.columns import union_all
from logweir.operators.decode import is_rejected
from logweir.operators.percentiles import exact_percentiles
from logweir.operators.requests import request_records
from logweir.operators.windows import (
    WindowMode,
    assign_hours,
    hours_late,
    in_day_window,
    in_expected_folder,
    with_load_day,
)
from logweir.periods import (
    hours_from,
    hours_of_days,
    number_of_hour,
    parse_process_time,
)
from logweir.scratch import materialize_as_table
from logweir.sources import FeedSource


def find_misfiled_requests(records: DataFrame) -> DataFrame:
    """Count requests that loads miss because they are in the wrong folder, by feed, hour and offset in hours."""
    return (
        records.filter(isnotnull("event_time") & ~in_expected_folder())
        .groupBy(
            "feed",
            hour_label(hour_number("event_time")).alias("job_id"),
            hours_late().alias("hours_late"),
        )
        .agg(
            count("*").alias("requests"), count_distinct("account_id").alias("accounts")
        )
    )


def reconcile_requests(records: DataFrame) -> DataFrame:
    """Reconcile input rows and records with rejected, misfiled and loaded counts per feed and folder date."""
    return (
        records.withColumn(
            "filed_right", when(isnotnull("event_time"), in_expected_folder())
        )
        .groupBy("feed", "year", "month", "day")
        .agg(
            count_if(zeroifnull("element_index") == 0).alias("input_rows"),
            count_if(~col("fault").eqNullSafe("empty_batch")).alias("records"),
            count_if(is_rejected()).alias("rejected"),
            count_if(~col("filed_right")).alias("misfiled"),
            count_if("filed_right").alias("loaded"),
        )
    )


def reconcile_site_reports(
    records: DataFrame, window: WindowMode = WindowMode.TRUNCATED
) -> DataFrame:
    """Count message outcomes and stored rows per site report folder, assuming a daily load at midnight."""
    in_window = in_day_window("event_time", hour_start("load_hour"), window)
    return (
        with_load_day(records)
        .withColumn("elements", when(in_window, size(plugin_elements("plugins"))))
        .groupBy("year", "month", "day")
        .agg(
            count("*").alias("messages"),
            count_if(is_rejected()).alias("rejected"),
            (count("event_time") - count("elements")).alias("outside_window"),
            count_if(col("elements") == 0).alias("empty_plugin_list"),
            count_if(col("elements") > 0).alias("loaded"),
            F.sum(zeroifnull("elements")).alias("stored_rows"),
        )
    )


def compute_folder_lag(records: DataFrame) -> DataFrame:
    """Compare the most common lag in days with the configured lag, per feed and folder date.

    Lag is the event date minus the folder date. If it is misconfigured, loads succeed but store almost none of the feed.
    """
    observed_lag = datediff("event_date", "folder_date")
    return (
        records.filter("event_time IS NOT NULL")
        .withColumns(
            {
                "folder_date": date_of_hour(folder_start()),
                "event_date": local_date("event_time"),
            }
        )
        .groupBy("feed", "folder_date", "lag_days", "event_date")
        .count()
        .groupBy("feed", "folder_date", col("lag_days").alias("assumed_lag_days"))
        .agg(
            min_by(observed_lag, struct(-col("count"), "event_date")).alias(
                "usual_lag_days"
            ),
            F.sum("count").alias("records"),
            (F.max("count") / F.sum("count")).alias("usual_share"),
        )
    )


def compute_hour_overlap(records: DataFrame) -> DataFrame:
    """Count the rows a truncated window loads on time, early, and also in the previous hour, per feed and hour."""
    is_early = col("load_hour") > hour_number("event_time")
    return (
        assign_hours(records, WindowMode.TRUNCATED)
        .groupBy("feed", "job_id")
        .agg(
            count_if(~is_early).alias("own_rows"),
            count_if(is_early).alias("early_rows"),
            count_if(is_early & in_expected_folder()).alias("doubled_rows"),
        )
    )


def _create_hours_df(spark: SparkSession, hours: Sequence[datetime]) -> DataFrame:
    """Create a DataFrame with the ``load_hour`` and ``job_id`` of each hour."""
    hours_df = spark.createDataFrame(
        pa.table({"load_hour": pa.array(map(number_of_hour, hours), pa.int64())})
    )
    return hours_df.withColumn("job_id", hour_label("load_hour"))


def missing_folders(
    source: FeedSource, start: str | datetime, end: str | datetime
) -> DataFrame:
    """Return one row per request feed and whole hour before ``end`` whose input folder is missing."""
    hours = hours_from(parse_process_time(start), parse_process_time(end))
    folder_structs = [
        struct(
            lit(feed.name).alias("feed"),
            folder_path("load_hour", feed.levels, feed.lag_days).alias("folder"),
        )
        for feed in source.request_feeds
    ]
    expected_folders = _create_hours_df(source.spark, hours).select(
        "job_id", inline(array(*folder_structs))
    )
    existing_folders = union_all(
        source.present_folders(
            feed, {feed.folder_for(hour) for hour in hours}
        ).withColumn("feed", lit(feed.name))
        for feed in source.request_feeds
    )
    return expected_folders.join(
        existing_folders, ["feed", "folder"], "left_anti"
    ).select("feed", "job_id", "folder")


def detect_volume_drops(
    source: FeedSource,
    start: str | datetime | None = None,
    end: str | datetime | None = None,
    min_volume_ratio: float = 0.25,
    min_baseline: int = 10,
) -> DataFrame:
    """Flag volume drops per request feed and hour, using the range's median for that hour of day as the baseline.

    A partially delivered folder does not fail a load, so only this audit detects it. Hours with a baseline below
    ``min_baseline`` requests have too little traffic to evaluate. The range defaults to all days covered by any folder.
    """
    if start is None and end is None:
        hours = hours_of_days(
            {
                hour.date()
                for feed in source.request_feeds
                for hour in source.hours_served(feed)
            }
        )
    else:
        hours = hours_from(parse_process_time(start), parse_process_time(end))
    records = request_records(
        source.request_feeds, lambda feed: source.read_present(feed, hours), columns=()
    )
    counts = (
        assign_hours(records, WindowMode.EXACT)
        .groupBy("feed", "load_hour")
        .agg(count("*").alias("requests"))
    )
    hour_of_day_window = Window.partitionBy("feed", hour_of_day("load_hour"))
    baseline = col("usual_requests")
    return (
        _create_hours_df(source.spark, hours)
        .withColumn("feed", explode(lit([feed.name for feed in source.request_feeds])))
        .join(counts, ["feed", "load_hour"], "left")
        .fillna({"requests": 0})
        .withColumn("usual_requests", median("requests").over(hour_of_day_window))
        .withColumn(
            "is_drop",
            (baseline >= min_baseline)
            & (col("requests") < baseline * min_volume_ratio),
        )
        .drop("load_hour")
    )


def compute_delivery_lag(records: DataFrame) -> DataFrame:
    """Compute event-to-queue latency and count events received after their hour ended, per message feed and day."""
    lags = records.filter("event_time IS NOT NULL").select(
        "feed",
        local_date("received_at").alias("received_day"),
        millis_between("received_at", "event_time").alias("lag_ms"),
        (hour_number("received_at") > hour_number("event_time")).alias(
            "after_hour_end"
        ),
    )
    group_keys = ["feed", "received_day"]
    percentiles = {"p50_ms": 50, "p99_ms": 99}
    lag_stats = exact_percentiles(
        materialize_as_table(lags),
        group_keys,
        "lag_ms",
        percentiles,
        flags=["after_hour_end"],
    )
    return lag_stats.withColumnsRenamed({"row_count": "events", "greatest": "max_ms"})
