"""Correlate site reports with traffic to detect blog takeovers and plugins that break sites."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    bool_or,
    col,
    count_if,
    floor,
    inline,
    lit,
    size,
    struct,
    unix_millis,
    when,
)

from logweir.functions import http
from logweir.functions.times import hour_number, to_millis, shift_timestamp
from logweir.functions.urls import has_site, url_site
from logweir.operators.columns import union_all
from logweir.operators.ordered import as_of_join, with_running_total
from logweir.periods import DAY, HOUR
from logweir.reports.plugins import plugin_snapshots
from logweir.scratch import materialize

_CHANGE_COLUMNS = ("url", "event_time", "plugin", "change_kind")


def takeover_indicators(bursts: DataFrame, reports: DataFrame) -> DataFrame:
    """Compare the reports before and after each login burst for every install on the targeted site.

    ``warning_signs`` counts up to three indicators: a login redirect (which suggests success), new users and new plugins.
    """
    snapshots = materialize(
        plugin_snapshots(reports, "number_users").select(
            "url",
            "event_time",
            struct("event_time", "number_users", "plugins").alias("state"),
        )
    )

    def join_nearest_snapshot(
        df: DataFrame, output_col: str, time_col: str, direction: int
    ) -> DataFrame:
        left = df.withColumn("order", direction * unix_millis(time_col))
        right = snapshots.withColumns(
            {"order": direction * unix_millis("event_time"), output_col: col("state")}
        )
        return as_of_join(
            left,
            right,
            "url",
            "order",
            floor(col("order") / to_millis(HOUR)),
            output_col,
        )

    targeted_installs = bursts.join(
        snapshots.select("url", url_site("url").alias("site")).distinct(), "site"
    )
    with_snapshots = join_nearest_snapshot(
        join_nearest_snapshot(targeted_installs, "before", "first_attempt", 1),
        "after",
        "last_attempt",
        -1,
    )
    new_users = col("after.number_users").cast("bigint") - col("before.number_users")
    added_plugins = array_except("after.plugins", "before.plugins")
    indicators = F.filter(
        array("redirects", new_users, array_size(added_plugins)),
        lambda count: count > 0,
    )
    return with_snapshots.select(
        "client_ip",
        "site",
        "url",
        "redirects",
        col("before.event_time").alias("before_time"),
        col("after.event_time").alias("after_time"),
        new_users.alias("new_users"),
        added_plugins.alias("added_plugins"),
        size(indicators).alias("warning_signs"),
    )


def _cumulative_traffic_before(boundaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``earlier``, each site's cumulative total per ``measure`` strictly before each boundary ``instant``."""
    measures = {"requests": lit(1), "errors": when(http.is_server_error(), 1)}
    site_requests = requests.filter(http.has_site()).select(
        http.site(), col("event_time").alias("instant"), "response_code"
    )
    boundary_rows = boundaries.select("site", "instant").withColumns(
        {"is_edge": lit(True), **dict.fromkeys(measures, lit(0))}
    )
    increments = (
        union_all(
            [
                site_requests.join(
                    boundaries.select("site").distinct(), "site", "left_semi"
                ).withColumns(measures),
                boundary_rows,
            ]
        )
        .unpivot(["site", "instant", "is_edge"], list(measures), "measure", "amount")
        .filter("amount IS NOT NULL")
        .groupBy("site", "measure", "instant")
        .agg(F.sum("amount").alias("amount"), bool_or("is_edge").alias("is_edge"))
    )
    totals = with_running_total(
        increments, ["site", "measure"], "instant", hour_number("instant"), "amount"
    )
    return totals.filter("is_edge").withColumn(
        "earlier", col("running_total") - col("amount")
    )


def change_impact(
    changes: DataFrame, requests: DataFrame, period: timedelta = DAY
) -> DataFrame:
    """Compare site traffic and server errors before and after plugin changes, grouped by plugin and change kind.

    A change occurs between two reports, so one ``period`` ends at the first and the other starts at the second. Only
    changes with requests in both periods are included. A period's traffic is the difference between the site's running
    totals at its boundaries, which avoids a range join between requests and changes.
    """

    def make_boundary(side: str, sign: int, timestamp: Column) -> Column:
        return struct(
            lit(side).alias("side"), lit(sign).alias("sign"), timestamp.alias("instant")
        )

    def sum_over_period(measure: str, side: str) -> Column:
        is_match = (col("measure") == measure) & (col("side") == side)
        return F.sum(when(is_match, col("sign") * col("earlier"))).alias(
            f"{measure}_{side}"
        )

    before_bounds = make_boundary(
        "before", -1, shift_timestamp("previous_time", -period)
    ), make_boundary("before", 1, col("previous_time"))
    after_bounds = make_boundary("after", -1, col("event_time")), make_boundary(
        "after", 1, shift_timestamp("event_time", period)
    )
    site_changes = changes.filter(has_site("url")).withColumn("site", url_site("url"))
    boundaries = materialize(
        site_changes.select(
            *_CHANGE_COLUMNS, "site", inline(array(*before_bounds, *after_bounds))
        )
    )
    per_change = (
        boundaries.join(
            materialize(_cumulative_traffic_before(boundaries, requests)),
            ["site", "instant"],
        )
        .groupBy(*_CHANGE_COLUMNS)
        .agg(
            *(
                sum_over_period(measure, side)
                for side in ("before", "after")
                for measure in ("requests", "errors")
            )
        )
        .filter("requests_before > 0 AND requests_after > 0")
    )
    errors_before, errors_after = (
        col(name).cast("decimal(19, 0)") for name in ("errors_before", "errors_after")
    )
    return per_change.groupBy("plugin", "change_kind").agg(
        F.count("*").alias("changes"),
        count_if(
            errors_after * col("requests_before")
            > errors_before * col("requests_after")
        ).alias("worsened"),
        *(
            F.sum(name).alias(name)
            for name in per_change.columns
            if name not in _CHANGE_COLUMNS
        ),
    )
