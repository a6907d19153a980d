"""Usage reports per customer account, for billing and traffic spike detection.

Requests are pre-aggregated by account and period before any window function runs, so each window partition holds
at most one row per period.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    trunc,
    when,
)

from logweir.functions import http
from logweir.functions.times import (
    hour_label,
    hour_number,
    local_date,
    slot_number,
    slot_start,
)
from logweir.periods import DAY
from logweir.scratch import materialize

BILLING_SLOT = timedelta(minutes=5)
# 95th-percentile billing discards the busiest 5% of a day's slots and charges for the next highest.
_BILLED_SLOT_RANK = DAY // BILLING_SLOT * 5 // 100 + 1


def daily_usage(requests: DataFrame) -> DataFrame:
    """Aggregate requests, bytes, distinct products and month-to-date bytes by account and day."""
    month_to_date_window = Window.partitionBy(
        "account_id", trunc("log_day", "month")
    ).orderBy("log_day")
    return (
        requests.filter("account_id IS NOT NULL")
        .groupBy("account_id", local_date("event_time").alias("log_day"))
        .agg(
            count("*").alias("requests"),
            F.sum(http.bytes_served()).alias("total_bytes"),
            count_distinct("product").alias("products"),
        )
        .withColumn(
            "month_to_date_bytes", F.sum("total_bytes").over(month_to_date_window)
        )
    )


def burst_bandwidth(requests: DataFrame) -> DataFrame:
    """Compute the peak and 95th-percentile bytes per five-minute slot for each account and day."""
    slot_volumes = (
        requests.filter("account_id IS NOT NULL AND response_size > 0")
        .withColumns(
            {
                "log_day": local_date("event_time"),
                "slot": slot_number("event_time", BILLING_SLOT),
            }
        )
        .groupBy("account_id", "log_day", "slot")
        .agg(F.sum("response_size").alias("volume"))
    )
    rank_window = Window.partitionBy("account_id", "log_day").orderBy(
        desc("volume"), "slot"
    )
    return (
        slot_volumes.withColumn("place", row_number().over(rank_window))
        .groupBy("account_id", "log_day")
        .agg(
            F.max("place").alias("active_slots"),
            F.max("volume").alias("peak_bytes"),
            slot_start(min_by("slot", "place"), BILLING_SLOT).alias("peak_start"),
            F.max(
                when(col("place") == _BILLED_SLOT_RANK, col("volume")).otherwise(0)
            ).alias("p95_bytes"),
        )
    )


def traffic_spikes(
    requests: DataFrame,
    min_requests: int = 20,
    factor: int = 10,
    lookback_hours: int = 24,
) -> DataFrame:
    """Find hours in which an account's request count exceeds ``factor`` times its trailing hourly mean.

    The first ``lookback_hours`` of the data are excluded because their lookback window is incomplete.
    """
    hourly_counts = materialize(
        requests.groupBy("account_id", hour_number("event_time").alias("hour")).agg(
            count("*").alias("requests"),
            count_distinct("client_ip").alias("distinct_clients"),
        )
    )
    lookback_window = (
        Window.partitionBy("account_id")
        .orderBy("hour")
        .rangeBetween(-lookback_hours, -1)
    )
    return (
        hourly_counts.filter("account_id IS NOT NULL")
        .withColumn(
            "prior_requests", coalesce(F.sum("requests").over(lookback_window), lit(0))
        )
        .filter(
            col("hour") >= hourly_counts.select(F.min("hour")).scalar() + lookback_hours
        )
        .filter(col("requests") >= min_requests)
        .filter(col("requests") * lookback_hours > col("prior_requests") * factor)
        .select(
            "account_id",
            hour_label("hour").alias("job_id"),
            "requests",
            "prior_requests",
            "distinct_clients",
        )
    )


def unbilled(requests: DataFrame) -> DataFrame:
    """Summarize each site's traffic logged without an account, with the most frequent account among its other requests.

    Requests without a site are grouped into one row with a null ``likely_account``.
    """
    by_account = requests.groupBy(http.site(), "account_id").agg(
        count("*").alias("requests"), F.sum(http.bytes_served()).alias("total_bytes")
    )
    request_count = col("requests")
    is_unbilled = isnull("account_id")
    billed_count = when(~is_unbilled & isnotnull("site"), request_count)
    return (
        by_account.groupBy("site")
        .agg(
            F.sum(when(is_unbilled, request_count)).alias("unbilled_requests"),
            F.sum(when(is_unbilled, col("total_bytes"))).alias("unbilled_bytes"),
            F.min(when(billed_count.isNotNull(), struct(-request_count, "account_id")))[
                "account_id"
            ].alias("likely_account"),
            (F.max(billed_count) / F.sum(billed_count)).alias("likely_share"),
        )
        .filter("unbilled_requests > 0")
    )
