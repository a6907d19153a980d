"""Learning URL templates such as ``/news/{slug}.html`` from the paths of all sites.

Sites run the same software but publish their own content. So a path segment that many sites share in the same
place is part of a route, and one that only a few have there is content and becomes a placeholder. Counting sites
instead of requests keeps one popular article from passing for a route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    left,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from logweir.functions import http
from logweir.scratch import materialize, materialize_as_table

INPUT_COLUMNS = ("uri_request", "response_code", "response_size")

_EXTENSION_PATTERN = r"\.(?<=[^.]\.)[a-z][a-z0-9]{0,4}\z"
_NUMBER_PATTERN = r"\A\d+\z"
_IDENTIFIER_PATTERN = r"\A(?=[a-f-]*\d)[0-9a-f-]{12,}\z"


def _route_segments(segments: DataFrame, min_sites: float) -> DataFrame:
    """Return each (``position``, ``segment``) pair that appears on at least ``min_sites`` sites."""
    site_counts = segments.groupBy("position", "segment").agg(
        count_distinct("site").alias("sites")
    )
    return site_counts.filter(col("sites") >= min_sites).select(
        "position", "segment", lit(True).alias("is_route")
    )


def _with_token(segments: DataFrame) -> DataFrame:
    """Add ``token``: the literal ``segment`` if it is part of a route, otherwise a placeholder plus its extension."""
    segment, stem = col("segment"), col("stem")
    token = (
        when(stem.rlike(_NUMBER_PATTERN), concat(lit("{number}"), "extension"))
        .when(col("is_route") | (segment == ""), segment)
        .when(stem.rlike(_IDENTIFIER_PATTERN), concat(lit("{id}"), "extension"))
        .otherwise(concat(lit("{slug}"), "extension"))
    )
    return (
        segments.withColumn("extension", regexp_extract(segment, _EXTENSION_PATTERN, 0))
        .withColumn("stem", left(segment, length(segment) - length("extension")))
        .withColumn("token", token)
    )


def mine_path_templates(
    requests: DataFrame, min_sites: int = 3, min_site_fraction: float = 0.01
) -> DataFrame:
    """Return each distinct ``site`` and ``path`` with its traffic metrics and lower-case ``template``.

    A route segment must appear on at least ``min_sites`` sites and at least ``min_site_fraction`` of all sites.
    """
    paths = materialize(
        requests.filter("uri_request IS NOT NULL")
        .groupBy(http.site(), http.path())
        .agg(
            count("*").alias("requests"),
            F.sum(http.bytes_served()).alias("total_bytes"),
            count_if(col("response_code") >= 400).alias("errors"),
        )
    )
    (site_count,) = paths.select(count_distinct("site")).first()
    path_parts = split(regexp_replace(lower("path"), "^/", ""), "/")
    segments = paths.select(
        "*", posexplode_outer(path_parts).alias("position", "segment")
    )
    routes = materialize_as_table(
        _route_segments(segments, max(min_sites, min_site_fraction * site_count))
    )
    ordered_tokens = sort_array(collect_list(struct("position", "token")))["token"]
    return (
        _with_token(segments.join(routes, ["position", "segment"], "left"))
        .groupBy(*paths.columns)
        .agg(concat(lit("/"), array_join(ordered_tokens, "/")).alias("template"))
    )


def traffic_by_template(requests: DataFrame) -> DataFrame:
    """Return traffic metrics, page and site counts, and the most requested path for each mined template."""
    return (
        mine_path_templates(requests)
        .groupBy("template")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("total_bytes").alias("total_bytes"),
            (F.sum("errors") / F.sum("requests")).alias("error_rate"),
            count("*").alias("pages"),
            count_distinct("site").alias("sites"),
            F.min(struct(-col("requests"), "path"))["path"].alias("busiest_path"),
        )
    )
