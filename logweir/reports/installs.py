"""Reports on blog installs: software versions, databases, activity and traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    sort_array,
    split_part,
    struct,
    trim,
    when,
)

from logweir.functions import http
from logweir.functions.times import (
    hour_number,
    to_millis,
    millis_between,
    whole_units_between,
)
from logweir.functions.urls import has_site, url_site
from logweir.operators.columns import union_all
from logweir.operators.ordered import (
    sum_by_state,
    with_previous_row,
    with_range_chunks,
    with_running_total,
)
from logweir.operators.site_reports import get_latest_reports
from logweir.periods import DAY
from logweir.scratch import materialize

_VERSION_PATTERN = r"\A *\d{1,9}(?:\.\d{1,9}){0,2} *\z"


def _version_sort_key(version_col: str) -> Column:
    """Return a zero-padded sort key for a version with up to three numeric components, or null if it is malformed."""
    components = [
        lpad(split_part(trim(version_col), lit("."), lit(index)), 9, "0")
        for index in (1, 2, 3)
    ]
    return when(col(version_col).rlike(_VERSION_PATTERN), concat(*components))


def find_outdated_installs(installs: DataFrame) -> DataFrame:
    """Find installs with a malformed or outdated version, along with the number of newer releases in the fleet."""
    installs = materialize(
        installs.select(
            "url", "hostname", "version", _version_sort_key("version").alias("release")
        )
    )
    releases = with_range_chunks(
        installs.select("release").dropna().distinct(), "release"
    )
    outdated_releases = (
        with_running_total(
            releases.withColumn("one", lit(1)), [], "release", col("range_chunk"), "one"
        )
        .select(
            "release",
            (releases.count() - col("running_total")).alias("releases_behind"),
        )
        .filter("releases_behind > 0")
    )
    outdated_installs = installs.join(materialize(outdated_releases), "release")
    return union_all([outdated_installs, installs.filter("release IS NULL")]).drop(
        "release"
    )


def find_dormant_installs(
    installs: DataFrame, requests: DataFrame, min_idle_days: int = 180
) -> DataFrame:
    """Find installs with no recent posts, along with their site's page views."""
    idle_installs = installs.select(
        "url",
        url_site("url").alias("site"),
        whole_units_between("event_time", "last_post", DAY).alias("idle_days"),
    ).filter(isnull("idle_days") | (col("idle_days") >= min_idle_days))
    views_by_site = (
        requests.filter(http.is_page_view())
        .groupBy(http.site())
        .agg(count("*").alias("page_views"), F.max("event_time").alias("last_view"))
    )
    return (
        idle_installs.join(materialize(views_by_site), "site", "left")
        .fillna({"page_views": 0})
        .select("url", "site", "idle_days", "page_views", "last_view")
    )


def find_unreported_sites(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Find sites that serve a login page, and therefore run a blog, but have never sent a report."""
    logins = (
        requests.filter(
            col("response_code").isin(200, 302) & http.has_site() & http.is_login_page()
        )
        .groupBy(http.site())
        .agg(
            count("*").alias("answered_logins"),
            F.max(struct("event_time", "hostname", "account_id")).alias("latest"),
        )
    )
    reported_sites = reports.select(url_site("url").alias("site")).distinct()
    return logins.join(reported_sites, "site", "left_anti").select(
        "site",
        "answered_logins",
        col("latest.event_time").alias("last_seen"),
        "latest.hostname",
        "latest.account_id",
    )


def database_load(installs: DataFrame) -> DataFrame:
    """Aggregate installs by database server. A database on ``localhost`` is attributed to the install's own host."""
    database_host = lower("database_host")
    server = when(database_host == "localhost", lower("hostname")).otherwise(
        database_host
    )
    return installs.groupBy(server.alias("database_server")).agg(
        count("*").alias("installs"),
        count_distinct("database_name").alias("database_count"),
        count_distinct("hostname").alias("web_hosts"),
        F.sum(greatest("number_posts", lit(0))).alias("total_posts"),
        F.sum(greatest("number_comments", lit(0))).alias("total_comments"),
        sort_array(collect_set("database_version")).alias("versions"),
    )


def comment_surges(reports: DataFrame, min_increase: int = 100) -> DataFrame:
    """Find reports whose comment count spiked since the install's previous report, which usually indicates spam."""
    valid_reports = reports.filter("url IS NOT NULL AND number_comments >= 0")
    lag_columns = ["event_time", "number_comments", "number_posts"]
    deduplicated = get_latest_reports(
        valid_reports.select("url", "message_id", *lag_columns), ["url", "event_time"]
    )
    new_comments = col("number_comments").cast("bigint") - col(
        "previous.number_comments"
    )
    elapsed_days = millis_between("event_time", "previous.event_time") / to_millis(DAY)
    return (
        with_previous_row(
            deduplicated, ["url"], "event_time", hour_number("event_time"), lag_columns
        )
        .filter(new_comments >= min_increase)
        .select(
            "url",
            "event_time",
            col("previous.event_time").alias("previous_time"),
            new_comments.alias("new_comments"),
            (col("number_posts").cast("bigint") - col("previous.number_posts")).alias(
                "new_posts"
            ),
            (new_comments / elapsed_days).alias("comments_per_day"),
        )
    )


def traffic_by_version(reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate requests and server errors by the site's last reported version and theme as of the request time."""
    site_reports = reports.filter(has_site("url")).select(
        url_site("url").alias("site"),
        "event_time",
        "message_id",
        struct("version", "theme").alias("state"),
    )
    state_changes = get_latest_reports(site_reports, ["site", "event_time"])
    request_counts = requests.groupBy(http.site(), "event_time").agg(
        count("*").alias("requests"),
        count_if(http.is_server_error()).alias("server_errors"),
    )
    measures = ["requests", "server_errors"]
    return (
        sum_by_state(
            request_counts,
            state_changes,
            "site",
            "event_time",
            hour_number("event_time"),
            measures,
        )
        .groupBy(isnotnull("state").alias("matched"), "state.version", "state.theme")
        .agg(
            F.sum("requests").alias("requests"),
            count("site").alias("sites"),
            F.sum("server_errors").alias("server_errors"),
        )
    )
