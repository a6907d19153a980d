"""Reports on sites and pages: page views, referrers and broken links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    struct,
    when,
)

from logweir.functions import http
from logweir.functions.urls import (
    has_site,
    is_asset,
    is_page,
    url_path,
    url_query,
    url_site,
)
from logweir.operators.graphs import link_depths, page_rank
from logweir.operators.groups import top_n_per_group
from logweir.scratch import materialize

HOME_PAGE = "/"


def url_dictionary(requests: DataFrame) -> DataFrame:
    """Return each distinct URL's components, request count and page views. URLs are parsed once, after aggregation."""
    url_counts = (
        requests.filter("uri_request IS NOT NULL")
        .groupBy("uri_request")
        .agg(
            count("*").alias("requests"),
            count_if(http.is_successful_get()).alias("served"),
        )
    )
    return url_counts.select(
        "uri_request",
        http.site(),
        http.path(),
        url_query("uri_request").alias("query_string"),
        is_asset(http.path()).alias("is_asset"),
        "requests",
        when(is_page("uri_request"), col("served")).otherwise(0).alias("page_views"),
    )


def top_pages(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each site's ``top_n`` most viewed pages, with visitor counts and share of the site's total views."""
    page_stats = (
        requests.filter(http.is_page_view())
        .groupBy(http.site(), http.path())
        .agg(count("*").alias("views"), count_distinct("client_ip").alias("visitors"))
    )
    ranked_pages = top_n_per_group(page_stats, ["site"], "path", "views", top_n)
    return ranked_pages.select("site", "path", "place", "views", "visitors", "share")


def referrers(requests: DataFrame) -> DataFrame:
    """Aggregate page views and hotlinked assets by site and external referring site."""
    is_hotlink = http.has_status(200) & is_asset(http.path())
    return (
        requests.filter(has_site("referrer"))
        .withColumns(
            {
                "site": http.site(),
                "referrer_site": url_site("referrer"),
                "is_hotlink": is_hotlink,
            }
        )
        .filter("site != referrer_site")
        .groupBy("site", "referrer_site")
        .agg(
            count("*").alias("requests"),
            count_if(http.is_page_view()).alias("page_views"),
            count_if("is_hotlink").alias("hotlinks"),
            F.sum(when(col("is_hotlink"), http.bytes_served()).otherwise(0)).alias(
                "hotlinked_bytes"
            ),
        )
    )


def referral_rank(
    requests: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each site's PageRank in the referral graph, with edges weighted by referred page views."""
    referrals = referrers(requests).filter("page_views > 0")
    edges = referrals.select("referrer_site", "site", "page_views").toDF(
        "source", "target", "weight"
    )
    return page_rank(edges, iterations, damping).withColumnsRenamed(
        {"node": "site", "in_degree": "referring_sites"}
    )


def broken_links(requests: DataFrame) -> DataFrame:
    """Find linked URLs that return 404, with the number of linking pages and the time of the last 200 response."""
    linking_page = struct(
        url_site("referrer").alias("site"), url_path("referrer").alias("path")
    )
    by_link = (
        requests.filter(
            (http.has_status(200) | (http.has_status(404) & has_site("referrer")))
            & http.has_site()
        )
        .groupBy(
            http.site(),
            http.path(),
            when(http.has_status(404), linking_page).alias("link"),
        )
        .agg(count("*").alias("requests"), F.max("event_time").alias("latest"))
    )
    is_broken = isnotnull("link")
    is_internal = col("link.site") == col("site")
    return (
        by_link.groupBy("site", "path")
        .agg(
            F.sum(when(is_broken, col("requests"))).alias("hits"),
            F.sum(when(is_internal, col("requests")).otherwise(0)).alias(
                "internal_hits"
            ),
            count("link").alias("linking_pages"),
            F.max(when(is_broken, col("latest"))).alias("last_hit"),
            F.max(when(~is_broken, col("latest"))).alias("last_served"),
        )
        .filter("hits > 0")
    )


def click_depth(requests: DataFrame) -> DataFrame:
    """Compute each viewed page's minimum click depth from its site's home page, using only links visitors followed."""
    source_path = when(url_site("referrer") == col("site"), url_path("referrer"))
    views = requests.filter(http.is_page_view()).select(
        http.site(), http.path(), "referrer"
    )
    clicks = materialize(
        views.groupBy("site", "path", source_path.alias("source")).count()
    )
    links = clicks.filter("source IS NOT NULL").withColumnsRenamed(
        {"site": "graph", "path": "target"}
    )
    depths = link_depths(links, start=HOME_PAGE).withColumnsRenamed(
        {"graph": "site", "node": "path"}
    )
    return (
        clicks.groupBy("site", "path")
        .agg(F.sum("count").alias("views"))
        .join(depths, ["site", "path"], "left")
        .withColumn("depth", when(col("path") == HOME_PAGE, 0).otherwise(col("depth")))
        .select("site", "path", "depth", "views")
    )
