"""Reports on plugin adoption, co-occurrence and changes over time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode_outer,
    zeroifnull,
)

from logweir.functions.plugins import has_plugin_list, plugin_set
from logweir.functions.times import hour_number, local_date
from logweir.operators.groups import with_share
from logweir.operators.itemsets import frequent_itemsets
from logweir.operators.ordered import with_previous_row
from logweir.operators.site_reports import get_latest_reports
from logweir.scratch import materialize

_REQUIRED_COLUMNS = ("url", "event_time", "message_id", "plugins")


def daily_adoption(reports: DataFrame) -> DataFrame:
    """Compute each plugin's daily count and share of reporting installs, using each install's last report of the day."""
    dated_reports = reports.filter("url IS NOT NULL").select(
        *_REQUIRED_COLUMNS, local_date("event_time").alias("report_day")
    )
    counts = (
        get_latest_reports(dated_reports, ["url", "report_day"])
        .select(
            "report_day",
            posexplode_outer(plugin_set("plugins")).alias("position", "plugin"),
        )
        .groupBy("report_day", "plugin")
        .agg(
            F.count("*").alias("installs"),
            count_if(zeroifnull("position") == 0).alias("reports"),
        )
    )
    shares = with_share(counts, ["report_day"], "installs", total_of="reports")
    return shares.filter("plugin IS NOT NULL").drop("reports")


def plugin_snapshots(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the ``plugins`` set and ``columns`` from the latest report with a plugin list, per install and event time."""
    plugin_reports = reports.filter(
        isnotnull("url") & has_plugin_list("plugins")
    ).select(*_REQUIRED_COLUMNS, *columns)
    return get_latest_reports(plugin_reports, ["url", "event_time"]).withColumn(
        "plugins", plugin_set("plugins")
    )


def detect_plugin_changes(reports: DataFrame) -> DataFrame:
    """Find plugins added or removed between an install's consecutive reports, ignoring reports with no plugin list."""
    return (
        with_previous_row(
            plugin_snapshots(reports),
            ["url"],
            "event_time",
            hour_number("event_time"),
            ["event_time", "plugins"],
        )
        .filter("plugins != previous.plugins")
        .select(
            "url",
            "event_time",
            col("previous.event_time").alias("previous_time"),
            array_except("plugins", "previous.plugins").alias("added"),
            array_except("previous.plugins", "plugins").alias("removed"),
        )
        .unpivot(
            ["url", "event_time", "previous_time"],
            ["added", "removed"],
            "change_kind",
            "plugins",
        )
        .select(
            "url",
            "event_time",
            explode("plugins").alias("plugin"),
            "change_kind",
            "previous_time",
        )
    )


def mine_frequent_plugin_sets(
    installs: DataFrame, min_installs: int = 3, min_percent: int = 1, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of plugins across installs, with their support and lift."""
    baskets = materialize(installs.select(col("plugins").alias("items")))
    total_installs = baskets.count()
    min_support_count = max(min_installs, math.ceil(total_installs * min_percent / 100))
    support = col("baskets") / total_installs
    expected_support = aggregate(
        "members.baskets", lit(1.0), lambda acc, count: acc * (count / total_installs)
    )
    return frequent_itemsets(baskets, min_support_count, max_size).select(
        col("members.item").alias("plugins"),
        col("baskets").alias("installs"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
    )
