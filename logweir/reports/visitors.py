"""Visitor behavior reports: sessions, page transitions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from logweir.functions import http
from logweir.functions.times import local_date
from logweir.operators.groups import with_share
from logweir.operators.sessions import (
    VISITOR,
    summarize_sessions,
    visitor_requests,
    with_session_number,
)
from logweir.scratch import materialize


def _with_page_views(requests: DataFrame) -> DataFrame:
    """Return visitor requests with ``view``: a sortable (time, path) struct for page views, null otherwise."""
    view = when(http.is_page_view(), struct("event_time", http.path()))
    return visitor_requests(requests).withColumn("view", view)


def sessions(requests: DataFrame) -> DataFrame:
    """Return one row per session with its duration, traffic totals, and entry and exit pages."""
    session_stats = summarize_sessions(
        _with_page_views(requests),
        requests=(F.sum, lit(1)),
        page_views=(F.sum, isnotnull("view").cast("int")),
        total_bytes=(F.sum, http.bytes_served()),
        first_view=(F.min, "view"),
        last_view=(F.max, "view"),
    )
    path_columns = {
        "entry_path": col("first_view.path"),
        "exit_path": col("last_view.path"),
    }
    return session_stats.withColumns(path_columns).drop("first_view", "last_view")


def _build_slot_steps(requests: DataFrame) -> DataFrame:
    """Sequence the distinct page views within each visitor's time slot, one row per view.

    All other requests are aggregated into a leading row with a null ``path``. The last row, flagged by
    ``closes_slot``, also holds the slot's ``first_time``, ``last_time`` and ``first_path``.
    """
    slot_window = Window.partitionBy(*VISITOR, "slot").orderBy("viewed_at", "path")
    return (
        _with_page_views(requests)
        .groupBy(
            *VISITOR, "slot", col("view.event_time").alias("viewed_at"), "view.path"
        )
        .agg(
            count("*").alias("copies"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
        .select(
            *VISITOR,
            "slot",
            "path",
            "copies",
            lead("path").over(slot_window).alias("next_path"),
            F.min("earliest").over(slot_window).alias("first_time"),
            F.max("latest").over(slot_window).alias("last_time"),
            first("path", ignorenulls=True).over(slot_window).alias("first_path"),
        )
        .withColumn("closes_slot", isnull("next_path"))
    )


def compute_page_transitions(requests: DataFrame) -> DataFrame:
    """Count page-to-page transitions within sessions for each site. A null ``to_path`` marks an exit.

    Page views are sorted within each time slot. Only the last row of each slot is used for cross-slot transitions.
    """
    steps = materialize(_build_slot_steps(requests))
    page_views = steps.filter("path IS NOT NULL")
    unit_count = lit(1)
    reloads = page_views.filter("copies > 1").select(
        "site", "path", "path", col("copies") - 1
    )
    intra_slot_transitions = page_views.filter("NOT closes_slot").select(
        "site", "path", "next_path", unit_count
    )
    session_window = Window.partitionBy(*VISITOR, "session_number").orderBy("slot")
    slot_boundary_transitions = (
        with_session_number(steps.filter("closes_slot"))
        .filter("path IS NOT NULL")
        .select("site", "path", lead("first_path").over(session_window), unit_count)
    )
    transitions = (
        reloads.union(intra_slot_transitions)
        .union(slot_boundary_transitions)
        .toDF("site", "from_path", "to_path", "moves")
    )
    totals = transitions.groupBy("site", "from_path", "to_path").agg(
        F.sum("moves").alias("moves")
    )
    return with_share(totals, ["site", "from_path"], "moves")


def compute_retention(requests: DataFrame) -> DataFrame:
    """Compute N-day retention by first-visit cohort, counting visitors who return to the same site."""
    return (
        requests.filter(isnotnull("client_ip") & http.is_page_view())
        .select(http.site(), "client_ip", local_date("event_time").alias("log_day"))
        .distinct()
        .withColumn(
            "cohort_day", F.min("log_day").over(Window.partitionBy("site", "client_ip"))
        )
        .groupBy("cohort_day", datediff("log_day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("visitors"))
        .withColumn(
            "share",
            col("visitors") / F.max("visitors").over(Window.partitionBy("cohort_day")),
        )
    )
