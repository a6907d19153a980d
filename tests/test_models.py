"""Tests for model quality on held-out data, data leakage and edge cases."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    explode,
    lit,
    to_json,
    when,
)

from logweir.duckdb_sql import load_statement
from logweir.functions import http
from logweir.functions.urls import url_site
from logweir.inputs import read_input_installs, read_input_requests
from logweir.models import (
    anomalies,
    forecast,
    queries,
    recommendations,
    robots,
    segments,
    templates,
)
from logweir.periods import HOUR, hour_job_id
from logweir.scratch import materialize_as_table
from tests.building import create_df, local_time, count_values
from tests.comparing import assert_matches_sql

BOT_SPLIT_TIME = local_time("2014-11-28 00:00")
FIRST_HOUR = local_time("2014-11-18 00:00")
FORECAST_SPLIT = local_time("2014-11-29 00:00")


@pytest.fixture(scope="module")
def requests(spark, samples):
    return materialize_as_table(read_input_requests(spark, str(samples / "sf0.1")))


@pytest.fixture(scope="module")
def awkward_requests(spark, awkward_dir):
    return materialize_as_table(read_input_requests(spark, awkward_dir))


def test_bot_classifier_meets_auc_threshold_on_holdout(requests, tmp_path):
    result = robots.classify_later_sessions(
        requests, BOT_SPLIT_TIME, str(tmp_path / "model")
    )
    scores = result.sessions.select("is_robot", "robot_score").toArrow().to_pandas()
    bot_ranks = scores["robot_score"].rank()[scores["is_robot"]]
    auc = (bot_ranks.mean() - (len(bot_ranks) + 1) / 2) / (len(scores) - len(bot_ranks))
    assert auc >= 0.85
    assert result.area_under_roc == pytest.approx(auc, abs=0.01)
    assert scores["robot_score"].between(0, 1).all()


def test_holdout_labels_do_not_leak_into_bot_scores(awkward_requests, tmp_path):
    def get_scores(df, model_name):
        sessions_df = robots.classify_later_sessions(
            df, BOT_SPLIT_TIME, str(tmp_path / model_name)
        ).sessions
        return sorted(count_values(sessions_df, "robot_score").elements())

    bot_agent = concat(lit("bot"), to_json(array("user_agent")))
    agent = when(col("event_time") < BOT_SPLIT_TIME, col("user_agent")).otherwise(
        bot_agent
    )
    assert get_scores(
        awkward_requests.withColumn("user_agent", agent), "b"
    ) == pytest.approx(get_scores(awkward_requests, "a"))


def test_every_holdout_session_gets_a_bot_score(spark, awkward_dir):
    scored_df = queries.robot_session_classifier(spark, awkward_dir).where(
        "robot_score BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        scored_df.drop("robot_score"), load_statement("later_sessions"), awkward_dir
    )


def test_bot_scores_default_to_half_without_positive_labels(awkward_requests, tmp_path):
    browser_df = awkward_requests.withColumn("user_agent", lit("browser"))
    result = robots.classify_later_sessions(
        browser_df, BOT_SPLIT_TIME, str(tmp_path / "model")
    )
    assert set(count_values(result.sessions, "robot_score")) == {0.5}
    assert result.area_under_roc is None


def test_forecast_is_no_worse_than_mean_baseline(requests):
    result = forecast.forecast_requests(requests, FIRST_HOUR, FORECAST_SPLIT)
    counts = count_values(requests, "product", "job_id")
    train_counts = count_values(
        requests.where(
            "product IS NOT NULL AND job_id BETWEEN '2014111800' AND '2014112823'"
        ),
        "product",
    )
    forecasts = list(count_values(result.hours).elements())
    assert Counter(product for product, *_ in forecasts) == dict.fromkeys(
        train_counts, 72
    )
    assert all(
        actual == counts[product, job_id] and predicted >= 0
        for product, job_id, actual, predicted in forecasts
    )

    mae = np.mean([abs(predicted - actual) for _, _, actual, predicted in forecasts])
    baseline_mae = np.mean(
        [
            abs(train_counts[product] / (11 * 24) - actual)
            for product, _, actual, _ in forecasts
        ]
    )
    assert (result.error, result.baseline_error) == pytest.approx((mae, baseline_mae))
    assert mae <= baseline_mae


def test_forecast_outperforms_mean_baseline_for_large_fleet(spark, requests):
    # Build a synthetic fleet from eight copies of the sample. The copies share its daily and weekly seasonality, but
    # each has its residuals (noise and bursts) shifted by a random offset to simulate independent sites.
    hours = np.arange(14 * 24)
    rng = np.random.default_rng(0)
    rows = []
    times = [FIRST_HOUR + hour * HOUR for hour in hours.tolist()]
    is_weekend = [time.weekday() >= 5 for time in times]
    design_matrix = np.column_stack(
        [
            np.ones(len(hours)),
            np.sin(hours * np.pi / 12),
            np.cos(hours * np.pi / 12),
            is_weekend,
        ]
    )
    counts = count_values(requests.dropna(subset="product"), "product", "job_id")
    for product in sorted({product for product, _ in counts}):
        sample = np.array([counts[product, hour_job_id(time)] for time in times])
        seasonal = design_matrix @ np.linalg.lstsq(design_matrix, sample)[0]
        total = sum(
            seasonal + np.roll(sample - seasonal, shift)
            for shift in rng.integers(len(hours), size=8)
        )
        rows += [(product, time, round(count)) for time, count in zip(times, total)]
    hourly_df = create_df(
        spark, rows, "product string, event_time timestamp, count int"
    )
    fleet_df = hourly_df.withColumn(
        "event_time", explode(array_repeat("event_time", col("count")))
    )

    assert fleet_df.where(col("event_time") < FORECAST_SPLIT).count() >= 500_000
    result = forecast.forecast_requests(fleet_df, FIRST_HOUR, FORECAST_SPLIT)
    assert result.error <= 0.8 * result.baseline_error


def test_holdout_data_does_not_leak_into_forecast(spark, awkward_dir, awkward_requests):
    train_df = awkward_requests.where(col("event_time") < FORECAST_SPLIT)
    train_only_forecast_df = forecast.forecast_requests(
        train_df, FIRST_HOUR, FORECAST_SPLIT
    ).hours
    full_forecast_df = queries.hourly_traffic_forecast(spark, awkward_dir)
    assert count_values(train_only_forecast_df.drop("actual_requests")) == count_values(
        full_forecast_df.drop("actual_requests")
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def k_means_labels(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
        )
    return labels


def test_segment_inertia_is_comparable_to_reference_k_means(requests, warehouse):
    centroids_table = warehouse.versioned_table(segments.SEGMENT_CENTRES_TABLE)
    accounts = (
        segments.segment_accounts(requests, centroids_table).toArrow().to_pandas()
    )
    features = np.log1p(
        accounts[["requests", "total_bytes", "distinct_clients", "posts"]]
    )
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    best_inertia = min(
        compute_inertia(points, k_means_labels(points, seed)) for seed in range(10)
    )
    assert set(accounts["segment"]) == set(range(5))
    assert compute_inertia(points, accounts["segment"].to_numpy()) <= 1.1 * best_inertia
    stored_means_df = (
        centroids_table.read().where("segment = 4").select("measure", "mean")
    )
    assert dict(stored_means_df.collect()) == pytest.approx(features.mean().to_dict())


def test_every_account_has_a_segment_and_exact_load_metrics(spark, awkward_dir):
    accounts_df = queries.account_load_segments(spark, awkward_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(
        accounts_df.drop("segment"), load_statement("account_loads"), awkward_dir
    )


def test_accounts_with_identical_load_share_a_segment(spark, feeds):
    for account in ("a", "b", None):
        feeds.log("2014-11-20 13:00", customer_id=account, method="POST", bytes_sent=-1)
    result_df = queries.account_load_segments(spark, feeds.write_tables())
    assert count_values(result_df) == {("a", 1, 0, 0, 1, 0): 1, ("b", 1, 0, 0, 1, 0): 1}


def validate_and_compute_hit_rates(installs_df) -> tuple[float, float]:
    """Validate the recommendations and recompute the model and popularity baseline hit rates on held-out plugins."""
    plugins = dict(installs_df.select("url", "plugins").collect())
    held_out = {
        url: names[len(url) % len(names)]
        for url, names in plugins.items()
        if len(names) >= 3
    }
    train_plugins = {
        url: set(names) - {held_out.get(url)} for url, names in plugins.items() if names
    }
    install_counts = Counter(name for names in train_plugins.values() for name in names)
    by_popularity = sorted(
        install_counts, key=lambda name: (-install_counts[name], name)
    )

    result = recommendations.recommend_with_holdout(installs_df)
    recommended = {url: [] for url in train_plugins}
    for url, rank, plugin, is_held_out in sorted(
        count_values(result.suggestions).elements()
    ):
        recommended[url].append(plugin)
        assert (rank, is_held_out) == (
            len(recommended[url]),
            plugin == held_out.get(url),
        )
    candidates = {
        url: [name for name in by_popularity if name not in train_plugins[url]]
        for url in train_plugins
    }
    for url, names in recommended.items():
        assert (
            len(names)
            == len(set(names) & set(candidates[url]))
            == min(5, len(candidates[url]))
        )

    hit_rates = tuple(
        np.mean([held_out[url] in ranking[url][:5] for url in held_out])
        for ranking in (recommended, candidates)
    )
    assert (result.hit_rate, result.baseline_hit_rate) == pytest.approx(hit_rates)
    return hit_rates


def test_recommendations_outperform_popularity_baseline(spark, samples):
    hit_rate, baseline = validate_and_compute_hit_rates(
        read_input_installs(spark, str(samples / "sf0.1"), "plugins")
    )
    assert hit_rate >= 1.2 * baseline


def test_install_gets_fewer_recommendations_only_when_candidates_run_out(
    spark, awkward_dir
):
    validate_and_compute_hit_rates(read_input_installs(spark, awkward_dir, "plugins"))


def test_templates_keep_shared_routes_and_parameterize_variable_segments(spark):
    paths = (
        "/",
        "/About/",
        "/news/{site}-story.html",
        "/item/{number}",
        "/file/00ff00ff00ff{number}a.pdf",
    )
    urls = [
        f"http://{site}.example{path.format(site=site, number=number)}?x"
        for number, site in enumerate("abcdef")
        for path in paths
    ]
    urls += ["http://a.example/news/a-story.html"] * 100 + [None]
    traffic_df = create_df(
        spark,
        [(url, 200, 1) for url in urls],
        "uri_request string, response_code int, response_size int",
    )
    assert set(
        count_values(
            templates.traffic_by_template(traffic_df), "template", "requests", "sites"
        )
    ) == {
        ("/", 6, 6),
        ("/about/", 6, 6),
        ("/news/{slug}.html", 106, 6),
        ("/item/{number}", 6, 6),
        ("/file/{id}.pdf", 6, 6),
    }


def reference_segment_token(segment: str, is_route: bool) -> str:
    stem, extension = re.fullmatch(
        r"(.*?)((?<=[^.])\.[a-z][a-z0-9]{0,4}|)", segment, re.DOTALL
    ).groups()
    if re.fullmatch("[0-9]+", stem):
        return "{number}" + extension
    if is_route or not segment:
        return segment
    return (
        "{id}"
        if re.fullmatch("[0-9a-f-]{12,}", stem) and re.search("[0-9]", stem)
        else "{slug}"
    ) + extension


def test_templates_match_reference_implementation(spark, awkward_dir, awkward_requests):
    path_counts = count_values(
        awkward_requests.where("uri_request IS NOT NULL"), http.site(), http.path()
    )
    path_segments = {
        key: list(enumerate(key[1].lower().removeprefix("/").split("/")))
        for key in path_counts
    }
    site_segments = {
        (site, segment)
        for (site, _), indexed in path_segments.items()
        if site
        for segment in indexed
    }
    site_counts = Counter(segment for _, segment in site_segments)
    expected = Counter()
    for key, count in path_counts.items():
        expected[
            "/"
            + "/".join(
                reference_segment_token(segment[1], site_counts[segment] >= 3)
                for segment in path_segments[key]
            )
        ] += count
    assert count_values(
        queries.url_template_mining(spark, awkward_dir), "template", "requests"
    ) == Counter(expected.items())


def test_injected_abusive_client_is_flagged_and_anomaly_rate_stays_low(spark, requests):
    abuse_df = spark.range(400).selectExpr(
        "'planted' AS client_ip",
        "timestamp_seconds(1416500000 + id) AS event_time",
        "'http://a.example/api' AS uri_request",
        "'PUT' AS method",
        "500 AS response_code",
    )
    scores_df = anomalies.score_clients(
        requests.unionByName(abuse_df, allowMissingColumns=True)
    )
    flagged_clients = count_values(scores_df.where("is_unusual"), "client_ip")
    assert "planted" in flagged_clients
    assert flagged_clients.total() < 0.1 * scores_df.count()


def test_anomaly_scores_match_reference_implementation(
    spark, awkward_dir, awkward_requests
):
    pdf = (
        awkward_requests.select(
            "*", http.site(), url_site("referrer").alias("referring")
        )
        .toArrow()
        .to_pandas()
    )
    flags_by_client = pd.DataFrame(
        {
            "client_errors": pdf["response_code"].between(400, 499),
            "server_errors": pdf["response_code"].between(500, 599),
            "posts": pdf["method"] == "POST",
            "other_methods": pdf["method"].notna()
            & ~pdf["method"].isin(["GET", "POST"]),
            "no_referrer": pdf["referring"].isna(),
        }
    ).groupby(pdf["client_ip"])
    by_client = pdf.assign(served=pdf["response_size"].clip(lower=0)).groupby(
        "client_ip"
    )
    site_hour_counts = (
        pdf.groupby(["client_ip", "site", "job_id"], dropna=False)
        .size()
        .groupby("client_ip")
    )
    volumes = [
        by_client.size(),
        by_client["served"].sum(),
        by_client[["site", "job_id"]].nunique(),
        site_hour_counts.max(),
    ]
    smoothed_rates = (flags_by_client.sum() + 5 * flags_by_client.mean().mean()).div(
        by_client.size() + 5, axis=0
    )
    features = pd.concat([*map(np.log1p, volumes), smoothed_rates], axis=1)
    clipped_z_scores = (
        ((features - features.mean()) / features.std(ddof=0)).fillna(0).clip(lower=0)
    )

    actual = (
        queries.unusual_client_detection(spark, awkward_dir)
        .select("client_ip", "score")
        .collect()
    )
    assert len(actual) == len(features)
    assert dict(actual) == pytest.approx(
        np.sqrt((clipped_z_scores**2).sum(axis=1)).to_dict()
    )
