"""Server health and load reports, built from request records or raw server log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lead,
    max_by,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from logweir.functions import http
from logweir.functions.times import (
    hour_number,
    hour_start,
    local_date,
    parse_local_timestamp,
    slot_number,
)
from logweir.operators.columns import evaluate_once
from logweir.operators.groups import top_n_per_group
from logweir.operators.ordered import interval_steps, with_running_total
from logweir.operators.percentiles import exact_percentiles
from logweir.periods import MINUTE
from logweir.scratch import materialize

_SWEEP_BUCKET_SIZE = 10 * MINUTE


def _filter_timed_entries(entries: DataFrame) -> DataFrame:
    """Add ``event_time`` and keep entries with a server name, a positive processing time and a valid timestamp."""
    valid_entries = entries.filter("server_name IS NOT NULL AND proc_time_us > 0")
    parsed_entries = valid_entries.withColumn(
        "event_time", evaluate_once(parse_local_timestamp("request_time"))
    )
    return parsed_entries.filter("event_time IS NOT NULL")


def compute_latency_percentiles(entries: DataFrame) -> DataFrame:
    """Compute exact processing time percentiles per server and handler."""
    percentiles = exact_percentiles(
        entries.filter("proc_time_us >= 0"),
        ["server_name", "handler"],
        "proc_time_us",
        {"p50_us": 50, "p95_us": 95, "p99_us": 99},
    )
    return percentiles.withColumnsRenamed(
        {"row_count": "requests", "greatest": "max_us"}
    )


def compute_peak_concurrency(entries: DataFrame) -> DataFrame:
    """Compute each server's peak concurrency, when it was first reached, and total busy time.

    Uses a sweep line: each request contributes +1 at its start and -1 at its end. Busy time is the sum of the
    timestamps at which the server becomes idle, minus the sum of those at which it becomes busy.
    """
    end_time = timestamp_micros(unix_micros("event_time") + col("proc_time_us"))
    deltas = (
        interval_steps(_filter_timed_entries(entries), col("event_time"), end_time)
        .groupBy("server_name", "instant")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("started"))
    )
    concurrency = with_running_total(
        deltas,
        ["server_name"],
        "instant",
        slot_number("instant", _SWEEP_BUCKET_SIZE),
        "step",
    )
    is_busy_end = col("running_total") == 0
    is_busy_start = col("running_total") == col("step")
    signed_timestamp_us = (
        is_busy_end.cast("int") - is_busy_start.cast("int")
    ) * unix_micros("instant")
    stats_by_concurrency = concurrency.groupBy("server_name", "running_total").agg(
        F.sum("started").alias("started"),
        F.min("instant").alias("first_reached"),
        F.sum(signed_timestamp_us.cast("decimal(28, 0)")).alias("busy_us"),
    )
    return stats_by_concurrency.groupBy("server_name").agg(
        F.sum("started").alias("requests"),
        F.max("running_total").alias("peak_requests"),
        max_by("first_reached", "running_total").alias("peak_time"),
        F.sum("busy_us").cast("bigint").alias("busy_us"),
    )


def find_noisy_accounts(entries: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` accounts by processing time per server and day."""
    usage = (
        _filter_timed_entries(entries)
        .groupBy(
            "server_name", local_date("event_time").alias("log_day"), "customer_id"
        )
        .agg(count("*").alias("requests"), F.sum("proc_time_us").alias("used_us"))
    )
    return top_n_per_group(
        usage, ["server_name", "log_day"], "customer_id", "used_us", top_n
    ).select(
        "server_name", "log_day", "customer_id", "place", "requests", "used_us", "share"
    )


def detect_error_incidents(requests: DataFrame, min_errors: int = 3) -> DataFrame:
    """Find consecutive hours in which a host had at least ``min_errors`` server errors and an error rate >= 50%."""
    affected_account = when(http.is_server_error(), col("account_id"))
    counts_by_account = materialize(
        requests.filter("hostname IS NOT NULL")
        .groupBy(
            "hostname",
            hour_number("event_time").alias("hour"),
            affected_account.alias("account_hit"),
        )
        .agg(
            count("*").alias("requests"),
            count_if(http.is_server_error()).alias("errors"),
        )
    )
    agg_exprs = (F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    # Gaps and islands: hour minus row number is constant across a host's consecutive hours.
    incident_id = col("hour") - row_number().over(
        Window.partitionBy("hostname").orderBy("hour")
    )
    incident_hours = (
        counts_by_account.groupBy("hostname", "hour")
        .agg(*agg_exprs)
        .filter((col("errors") >= min_errors) & (2 * col("errors") >= col("requests")))
        .select("hostname", "hour", incident_id.alias("incident"))
    )
    return (
        counts_by_account.join(incident_hours, ["hostname", "hour"])
        .groupBy("hostname", "incident")
        .agg(
            hour_start(F.min("hour")).alias("incident_start"),
            hour_start(F.max("hour") + 1).alias("incident_end"),
            *agg_exprs,
            count_distinct("account_hit").alias("accounts_hit"),
        )
        .drop("incident")
    )


def detect_log_gaps(requests: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find log gaps of at least ``min_hours`` full hours between a host's first request and the end of the data."""
    by_hour = requests.groupBy("hostname", hour_number("event_time").alias("hour"))
    active_hours = materialize(by_hour.agg(F.max("event_time").alias("last_request")))
    last_gap_hour = coalesce(
        col("next_hour") - 1, active_hours.select(F.max("hour")).scalar()
    )
    return (
        active_hours.filter("hostname IS NOT NULL")
        .withColumn(
            "next_hour",
            lead("hour").over(Window.partitionBy("hostname").orderBy("hour")),
        )
        .select(
            "hostname",
            hour_start(col("hour") + 1).alias("silent_from"),
            (last_gap_hour - col("hour")).alias("silent_hours"),
            "last_request",
            isnotnull("next_hour").alias("recovered"),
        )
        .filter(col("silent_hours") >= min_hours)
    )
