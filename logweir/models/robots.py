"""Behaviour-based bot detection, used to find bots that spoof a browser user agent.

Labels come from bots that self-identify in their user agent. No feature uses the user agent or client IP, so a
high score for a session with a browser user agent is independent evidence of a bot.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    ln,
    log1p,
    lower,
    signum,
    when,
)

from logweir.functions import http
from logweir.functions.times import millis_between
from logweir.functions.urls import has_site, is_asset, url_site
from logweir.operators.sessions import VISITOR, summarize_sessions, visitor_requests
from logweir.periods import parse_process_time
from logweir.scratch import materialize

log = logging.getLogger(__name__)

INPUT_COLUMNS = (
    "client_ip",
    "user_agent",
    "uri_request",
    "method",
    "http_version",
    "response_code",
    "referrer",
)


@dataclass(frozen=True)
class RobotScores:
    """Scored sessions and their ROC AUC, which is None unless both classes are present."""

    sessions: DataFrame
    area_under_roc: float | None


def _request_features() -> dict[str, Column]:
    """Return the boolean request-level feature expressions, keyed by name."""
    return {
        "asset": is_asset("path"),
        "home_page": col("path") == "/",
        "robots_file": lower("path") == "/robots.txt",
        "query": col("uri_request").contains("?"),
        "login": http.is_login_attempt(),
        "head": col("method") == "HEAD",
        "post": col("method") == "POST",
        "old_protocol": col("http_version") == "HTTP/1.0",
        "referred": has_site("referrer"),
        "followed_link": url_site("referrer") == col("site"),
        "not_modified": http.has_status(304),
        "not_found": http.has_status(404),
    }


def session_features(requests: DataFrame) -> DataFrame:
    """Return one row per session with its visitor key, ``session_start``, ``is_robot`` label and ``features`` array.

    Features cover request volume and timing, plus each request flag's rate and whether it occurs at all.
    """
    request_flags = _request_features()
    sessions = summarize_sessions(
        visitor_requests(requests).withColumn("path", http.path()),
        requests=(F.sum, lit(1)),
        **{
            flag: (F.sum, when(condition, 1).otherwise(0))
            for flag, condition in request_flags.items()
        },
    )
    request_count = col("requests")
    duration_seconds = millis_between("session_end", "session_start") / 1000
    features = array(
        ln(request_count),
        log1p(duration_seconds),
        log1p(duration_seconds / greatest(request_count - 1, lit(1))),
        *(col(flag) / request_count for flag in request_flags),
        *(signum(flag) for flag in request_flags),
    )
    return sessions.select(
        *VISITOR,
        "session_start",
        http.is_bot_user_agent("user_agent").alias("is_robot"),
        features.alias("features"),
    )


def _to_model_input(features: DataFrame) -> DataFrame:
    return features.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("is_robot").cast("double"),
        }
    )


def train(features: DataFrame, model_path: str) -> None:
    """Fit a classifier and save it. Both classes must be present, and ``model_path`` must not exist yet."""
    LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4).fit(
        _to_model_input(features)
    ).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Add ``robot_score``, the bot probability predicted by the saved classifier."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        _to_model_input(features)
    )
    return predictions.withColumn("robot_score", vector_to_array("probability")[1])


def classify_later_sessions(
    requests: DataFrame, train_cutoff: str | datetime, model_path: str
) -> RobotScores:
    """Train on sessions starting before the cutoff and score the rest. All score 0.5 if training lacks a class."""
    features = materialize(session_features(requests))
    is_train = col("session_start") < parse_process_time(train_cutoff)
    split_label_pairs = {
        tuple(row) for row in features.select(is_train, "is_robot").distinct().collect()
    }
    holdout = features.filter(~is_train)
    if {(True, True), (True, False)} <= split_label_pairs:
        train(features.filter(is_train), model_path)
        scored = score(holdout, model_path)
    else:
        scored = holdout.withColumn("robot_score", lit(0.5))
    scored = scored.select(*VISITOR, "session_start", "is_robot", "robot_score")

    auc = None
    if {(False, True), (False, False)} <= split_label_pairs:
        labelled = scored.withColumn("label", col("is_robot").cast("double"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="robot_score").evaluate(
            labelled
        )
    log.info("area under the ROC curve of the later sessions: %s", auc)
    return RobotScores(scored, auc)
