"""Aggregate traffic reports: dashboard totals, user agent share and cache statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    isnotnull,
    lower,
    regexp_extract,
    trim,
    try_divide,
    when,
)

from logweir.functions import http
from logweir.functions.times import local_date
from logweir.operators.groups import with_share

_CACHE_TOKEN_PATTERN = r"(?:\A| )(?i:cache)=([^ ]*)"
_AGENT_FAMILY_PATTERN = r"\A([^/ ]*)"


def cube(requests: DataFrame) -> DataFrame:
    """Aggregate requests, bytes and distinct accounts for every grouping set of day, product and status class.

    ``rolled_up`` is a bitmask of the omitted dimensions, which distinguishes totals from actual null groups. The cube
    expands its input eightfold, so requests are pre-aggregated to one row per account and dimension combination.
    """
    dimensions = ("log_day", "product", "status_class")
    account_totals = (
        requests.withColumns(
            {"log_day": local_date("event_time"), "status_class": http.status_class()}
        )
        .groupBy(*dimensions, "account_id")
        .agg(
            count("*").alias("requests"),
            F.sum(http.bytes_served()).alias("total_bytes"),
        )
    )
    totals = account_totals.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("requests").alias("requests"),
        F.sum("total_bytes").alias("total_bytes"),
        count_distinct("account_id").alias("accounts"),
    )
    return totals.select(
        "rolled_up", *dimensions, "requests", "total_bytes", "accounts"
    )


def compute_user_agent_share(requests: DataFrame) -> DataFrame:
    """Compute each product's traffic share by user agent type and family, classifying each distinct agent once."""
    trimmed_agent = trim("user_agent")
    agent = col("agent")
    agent_kind = (
        when(agent.isNull(), "unknown")
        .when(http.is_bot_user_agent(agent), "robot")
        .when(agent.contains("mobile"), "mobile")
        .otherwise("other")
    )
    family_totals = (
        requests.groupBy("product", "user_agent")
        .agg(
            count("*").alias("requests"),
            F.sum(http.bytes_served()).alias("total_bytes"),
        )
        .withColumn("agent", when(~trimmed_agent.isin("", "-"), lower(trimmed_agent)))
        .groupBy(
            "product",
            agent_kind.alias("agent_kind"),
            regexp_extract(agent, _AGENT_FAMILY_PATTERN, 1).alias("agent_family"),
        )
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )
    return with_share(family_totals, ["product"], "requests")


def compute_cache_stats(requests: DataFrame) -> DataFrame:
    """Compute cache hits, misses and hit ratio per site and day."""
    is_hit = col("state") == "hit"
    hits = count_if(is_hit)
    misses = count_if(col("state") == "miss")
    return (
        requests.filter(isnotnull("event_time") & http.has_site())
        .withColumn(
            "state", lower(regexp_extract("additional", _CACHE_TOKEN_PATTERN, 1))
        )
        .groupBy(http.site(), local_date("event_time").alias("log_day"))
        .agg(
            count("*").alias("requests"),
            hits.alias("hits"),
            misses.alias("misses"),
            try_divide(hits, hits + misses).alias("hit_ratio"),
            F.sum(when(is_hit, http.bytes_served()).otherwise(0)).alias("hit_bytes"),
        )
    )
