"""Approximate aggregations using sketches: bounded-size summaries that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    struct,
    xxhash64,
)

from logweir.functions import http
from logweir.functions.times import local_date
from logweir.sinks.table import Table, TableSpec

VISITOR_SKETCHES_TABLE = TableSpec(
    name="visitor_sketches",
    comment="HyperLogLog sketches of client addresses per site and day",
    schema="site string, sketch binary, log_day date",
    partition_by=("log_day",),
)

# 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
_HLL_PRECISION = 14
# Rank error is below 0.1% with 99% confidence.
_KLL_SIZE = 4096
# Count error is at most 3.5 / 8192 of the total row count, about 0.04%.
_MAX_CLIENTS_TRACKED = 6000


def store_visitor_sketches(requests: DataFrame, table: Table) -> None:
    """Write an HLL sketch of client IPs per site and day, overwriting the partitions for the days in ``requests``."""
    # Hash the IPs first: the sketch ignores empty strings, which must be counted like any other address.
    sketches = (
        requests.filter(http.has_client_and_site())
        .groupBy(http.site(), local_date("event_time").alias("log_day"))
        .agg(hll_sketch_agg(xxhash64("client_ip"), _HLL_PRECISION).alias("sketch"))
    )
    table.overwrite(table.clustered(sketches))


def estimate_distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per site and day from stored sketches. A null site or day marks a rollup row."""
    return sketches.cube("site", "log_day").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors")
    )


def estimate_response_size_quantiles(
    requests: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate response size quantiles per product and day. Results are observed values, never interpolated."""
    quantile_structs = [
        struct(
            lit(percentile).alias("percent_point"),
            kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
                "size_bytes"
            ),
        )
        for percentile in percentiles
    ]
    return (
        requests.filter("response_size >= 0")
        .groupBy("product", local_date("event_time").alias("log_day"))
        .agg(
            count("*").alias("requests"),
            kll_sketch_agg_bigint("response_size", _KLL_SIZE).alias("sketch"),
        )
        .select("*", inline(array(*quantile_structs)))
        .select("product", "log_day", "percent_point", "requests", "size_bytes")
    )


def find_heavy_hitters(requests: DataFrame, min_percent: float = 0.75) -> DataFrame:
    """Find clients whose estimated share of a day's requests is at least ``min_percent`` percent."""
    max_heavy_hitters = int(100 / min_percent) + 1
    top_clients = call_function(
        "approx_top_k", "client_ip", lit(max_heavy_hitters), lit(_MAX_CLIENTS_TRACKED)
    )
    return (
        requests.filter("client_ip IS NOT NULL")
        .groupBy(local_date("event_time").alias("log_day"))
        .agg(count("*").alias("day_requests"), top_clients.alias("top"))
        .select("log_day", inline("top").alias("client_ip", "requests"), "day_requests")
        .filter(col("requests") * 100 >= col("day_requests") * min_percent)
    )
