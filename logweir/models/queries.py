"""Entry points for running the models on a directory of feeds or on stored requests.

Evaluation metrics are logged. The default timestamps are only examples; the CLI requires explicit values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweir.inputs import (
    InputSource,
    read_input_installs,
    read_input_requests,
    get_warehouse,
)
from logweir.models import (
    anomalies,
    forecast,
    recommendations,
    robots,
    segments,
    templates,
)
from logweir.scratch import new_scratch_path


def robot_session_classifier(
    spark: SparkSession,
    data: InputSource,
    learn_before: str = "2014-11-28 00:00 -0700",
    model_path: str | None = None,
) -> DataFrame:
    """Train a robot classifier on sessions before ``learn_before`` and score the later sessions."""
    requests = read_input_requests(spark, data, *robots.INPUT_COLUMNS)
    model_path = model_path or new_scratch_path(spark, "robot-model")
    return robots.classify_later_sessions(requests, learn_before, model_path).sessions


def hourly_traffic_forecast(
    spark: SparkSession,
    data: InputSource,
    learn_from: str = "2014-11-18 00:00 -0700",
    forecast_from: str = "2014-11-29 00:00 -0700",
) -> DataFrame:
    """Return each product's predicted and actual hourly requests over a three-day horizon."""
    return forecast.forecast_requests(
        read_input_requests(spark, data, "product"), learn_from, forecast_from
    ).hours


def account_load_segments(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each account's load and assign it to one of five segments of similar accounts."""
    centroids_table = get_warehouse(spark, data).versioned_table(
        segments.SEGMENT_CENTRES_TABLE
    )
    return segments.segment_accounts(
        read_input_requests(spark, data, *segments.INPUT_COLUMNS), centroids_table
    )


def plugin_recommendations(
    spark: SparkSession, data: InputSource, clusters: int = recommendations.CLUSTERS
) -> DataFrame:
    """Recommend five plugins per install, flagging any that matches its held-out plugin."""
    installs = read_input_installs(spark, data, "plugins")
    return recommendations.recommend_with_holdout(
        installs, clusters=int(clusters)
    ).suggestions


def url_template_mining(spark: SparkSession, data: InputSource) -> DataFrame:
    """Aggregate traffic by URL template, with ids and slugs replaced by placeholders."""
    return templates.traffic_by_template(
        read_input_requests(spark, data, *templates.INPUT_COLUMNS)
    )


def unusual_client_detection(spark: SparkSession, data: InputSource) -> DataFrame:
    """Score each client by how far it deviates from typical traffic."""
    return anomalies.score_clients(
        read_input_requests(spark, data, *anomalies.INPUT_COLUMNS)
    )
