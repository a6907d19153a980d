"""Anomaly detection that scores clients by how far their activity exceeds the average."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnull,
    lit,
    log1p,
    sqrt,
    when,
)

from logweir.functions import http
from logweir.functions.times import hour_number
from logweir.functions.urls import has_site
from logweir.models.scaling import fit_scales
from logweir.scratch import materialize

INPUT_COLUMNS = (
    "client_ip",
    "uri_request",
    "method",
    "response_code",
    "response_size",
    "referrer",
)

_VOLUME_COLUMNS = (
    "requests",
    "total_bytes",
    "sites",
    "active_hours",
    "busiest_site_hour",
)

# Pseudo-count that smooths rates towards the mean, so that a client whose only request failed is not flagged.
_PRIOR_REQUESTS = 5


def _suspicious_request_conditions() -> dict[str, Column]:
    """Return a predicate for each request category that is suspicious at a high rate."""
    return {
        "client_errors": http.is_client_error(),
        "server_errors": http.is_server_error(),
        "posts": col("method") == "POST",
        "other_methods": ~col("method").isin("GET", "POST"),
        "no_referrer": isnull("referrer") | ~has_site("referrer"),
    }


def _aggregate_client_features(
    requests: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    site_hours = (
        requests.filter("client_ip IS NOT NULL")
        .groupBy("client_ip", http.site(), hour_number("event_time").alias("hour"))
        .agg(
            count("*").alias("requests"),
            F.sum(http.bytes_served()).alias("total_bytes"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    return site_hours.groupBy("client_ip").agg(
        *(F.sum(name).alias(name) for name in ("requests", "total_bytes", *conditions)),
        count_distinct("site").alias("sites"),
        count_distinct("hour").alias("active_hours"),
        F.max("requests").alias("busiest_site_hour"),
    )


def score_clients(requests: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each client's anomaly ``score``, its ``main_reason``, and whether the score reaches ``threshold``.

    Log-scaled volumes and suspicious request rates are converted to z-scores across all clients. Negative
    z-scores are clipped to 0, since low activity is not a threat. The score is the L2 norm of that vector,
    so several moderate deviations can flag a client that no single rule would.
    """
    conditions = _suspicious_request_conditions()
    clients = materialize(_aggregate_client_features(requests, conditions))
    rate_scales = fit_scales(
        clients, {name: col(name) / col("requests") for name in conditions}
    )
    features = {name: log1p(name) for name in _VOLUME_COLUMNS} | {
        name: (col(name) + _PRIOR_REQUESTS * scale.mean)
        / (col("requests") + _PRIOR_REQUESTS)
        for name, scale in rate_scales.items()
    }
    scales = fit_scales(clients, features)
    z_scores = array(
        *(
            greatest(scales[name].standardised(value), lit(0.0))
            for name, value in features.items()
        )
    )
    score = sqrt(aggregate("excesses", lit(0.0), lambda acc, z: acc + z * z))
    top_feature = get(
        lit(list(features)), array_position("excesses", array_max("excesses")) - 1
    )
    return (
        clients.withColumn("excesses", z_scores)
        .withColumn("score", score)
        .withColumn("main_reason", when(col("score") > 0, top_feature))
        .withColumn("is_unusual", col("score") >= threshold)
        .select(
            "client_ip",
            "requests",
            "sites",
            "active_hours",
            "score",
            "main_reason",
            "is_unusual",
        )
    )
