"""Sessionize requests by visitor.

Time is bucketed into slots the length of the session gap, so a visitor's requests within a slot always belong to
the same session. They are pre-aggregated before the shuffle, and the window that merges slots into sessions sees at
most 48 rows per visitor per day, even for a skewed key such as a proxy that sends a third of all traffic.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag

from logweir.functions import ColumnOrName, http
from logweir.functions.times import to_millis, millis_between, slot_number

VISITOR = ("site", "client_ip", "user_agent")
# Inactivity longer than this starts a new session.
SESSION_GAP = timedelta(minutes=30)

# An aggregate function and its input column. The function must support re-aggregation, like sum, min or max.
Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def visitor_requests(requests: DataFrame) -> DataFrame:
    """Filter to requests with a known client and site, and add ``site`` and ``slot``."""
    identified_requests = requests.filter(http.has_client_and_site())
    return identified_requests.withColumns(
        {"site": http.site(), "slot": slot_number("event_time", SESSION_GAP)}
    )


def with_session_number(slots: DataFrame) -> DataFrame:
    """Number the sessions of each visitor, given one row per visitor and slot with ``first_time`` and ``last_time``."""
    visitor_window = Window.partitionBy(*VISITOR).orderBy("slot")
    slots_with_gaps = slots.withColumn(
        "pause", millis_between("first_time", lag("last_time").over(visitor_window))
    )
    return slots_with_gaps.withColumn(
        "session_number",
        count_if(col("pause") > to_millis(SESSION_GAP)).over(visitor_window),
    )


def summarize_sessions(requests: DataFrame, **measures: Measure) -> DataFrame:
    """Aggregate ``visitor_requests`` to one row per session, with ``session_start``, ``session_end`` and ``measures``."""
    slots = requests.groupBy(*VISITOR, "slot").agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in measures.items()
        ),
    )
    return (
        with_session_number(slots)
        .groupBy(*VISITOR, "session_number")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        )
        .drop("session_number")
    )
