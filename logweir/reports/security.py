"""Detection of brute-force login attacks and vulnerability scanners."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    create_map,
    explode_outer,
    lit,
    struct,
    substr,
    when,
)

from logweir.functions import http
from logweir.functions.times import hour_number, local_date, shift_timestamp
from logweir.operators.graphs import connected_components
from logweir.operators.ordered import interval_steps, with_running_total
from logweir.scratch import materialize


def detect_login_bursts(
    requests: DataFrame,
    min_attempts: int = 5,
    window_duration: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find client-site pairs with at least ``min_attempts`` login attempts within ``window_duration``.

    Each attempt increments a running total and decrements it on expiry. This is linear in the number of attempts,
    whereas a sliding window would re-aggregate its entire frame for every row.
    """
    attempts = requests.filter(http.is_login_attempt()).select(
        "client_ip", http.site(), "event_time", "response_code"
    )
    is_increment = col("step") > 0
    deltas = (
        interval_steps(
            attempts, col("event_time"), shift_timestamp("event_time", window_duration)
        )
        .groupBy("client_ip", "site", "instant")
        .agg(
            F.sum("step").alias("step"),
            count_if(is_increment).alias("attempts"),
            count_if(is_increment & http.has_status(302)).alias("redirects"),
        )
    )
    return (
        with_running_total(
            deltas, ["client_ip", "site"], "instant", hour_number("instant"), "step"
        )
        .groupBy("client_ip", "site")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.max("running_total").alias("peak_burst"),
            F.min(when(col("running_total") >= min_attempts, col("instant"))).alias(
                "first_alert"
            ),
            F.sum("redirects").alias("redirects"),
            F.min("instant").alias("first_attempt"),
            shift_timestamp(F.max("instant"), -window_duration).alias("last_attempt"),
        )
        .filter("first_alert IS NOT NULL")
    )


def find_attack_rings(bursts: DataFrame) -> DataFrame:
    """Assign each client from ``detect_login_bursts`` to a ring: its connected component in the client-site graph."""
    # Prefixes prevent client and site IDs from colliding. Clients sort first, so the ring ID is always a client.
    client_node = concat(lit("c"), "client_ip")
    site_node = concat(lit("s"), "site")
    edges = materialize(
        bursts.select(client_node.alias("one"), site_node.alias("other"), "attempts")
    )
    attempts = edges.groupBy(col("one").alias("node")).agg(
        F.sum("attempts").alias("attempts")
    )
    members = materialize(connected_components(edges).join(attempts, "node", "left"))
    is_client = col("node").startswith("c")
    rings = members.groupBy("component").agg(
        count_if(is_client).alias("ring_clients"),
        count_if(~is_client).alias("ring_sites"),
        F.sum("attempts").alias("ring_attempts"),
    )
    return (
        members.filter(is_client)
        .join(materialize(rings), "component")
        .withColumns(
            {
                "client_ip": substr("node", lit(2)),
                "ring_id": substr("component", lit(2)),
            }
        )
        .select("client_ip", "ring_id", "ring_clients", "ring_sites", "ring_attempts")
    )


def detect_scanners(requests: DataFrame, min_sites: int = 3) -> DataFrame:
    """Find client-day pairs with a 404 rate of at least 50% and 404s on at least ``min_sites`` sites."""
    # Explode each 404 into a site row and a path row so that a single shuffle deduplicates both.
    target_map = create_map(lit("site"), http.site(), lit("path"), http.path())
    targets = (
        requests.filter(http.has_client_and_site())
        .select(
            "*",
            explode_outer(when(http.has_status(404), target_map)).alias(
                "kind", "target"
            ),
        )
        .groupBy(
            "client_ip", local_date("event_time").alias("log_day"), "kind", "target"
        )
        .agg(count("*").alias("hits"))
    )
    hits = col("hits")
    is_site = col("kind") == "site"
    is_path = col("kind") == "path"
    return (
        targets.groupBy("client_ip", "log_day")
        .agg(
            F.sum(when(is_site, 0).otherwise(hits)).alias("requests"),
            F.sum(when(is_path, hits)).alias("misses"),
            count_if(is_site).alias("sites_probed"),
            count_if(is_path).alias("paths_probed"),
            F.min(when(is_path, struct(-hits, "target")))["target"].alias("top_path"),
        )
        .filter(
            (2 * col("misses") >= col("requests")) & (col("sites_probed") >= min_sites)
        )
    )
