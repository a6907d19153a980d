"""Test that sketch estimates stay within their error bounds on inputs too large for exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from logweir.functions import http
from logweir.functions.times import local_date
from logweir.inputs import Inputs, read_input_requests
from logweir.reports import queries
from logweir.scratch import materialize_as_table
from logweir.sources import open_feeds
from tests.building import count_values


@pytest.fixture(scope="module")
def traffic(spark, awkward_dir) -> Inputs:
    """Return the edge-case dataset plus two high-volume days with client shares of 33%, 1.1%, 0.4% and a long tail."""
    high_volume_df = spark.range(300_000).selectExpr(
        "timestamp_seconds(1420113600 + id div 150000 * 86400) AS event_time",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 90 = 1 THEN 'heavy' WHEN id % 240 = 2 THEN 'light'"
        " ELSE string(id % 200000) END AS client_ip",
        "concat('http://site', int(ln(pmod(hash(id), 100000) + 1)), '.example/') AS uri_request",
        "bigint(pow(pmod(hash(id), 100000), 2)) AS response_size",
    )
    requests_df = high_volume_df.unionByName(
        read_input_requests(spark, awkward_dir), allowMissingColumns=True
    )
    dated_df = requests_df.withColumn("local_day", local_date("event_time"))
    return Inputs(open_feeds(spark, awkward_dir), materialize_as_table(dated_df))


def test_visitor_estimates_are_within_five_percent(spark, traffic):
    valid_df = traffic.requests.filter(http.has_client_and_site())
    clients = defaultdict(set)
    for site, day, client in count_values(
        valid_df, http.site(), "local_day", "client_ip"
    ):
        for group in ((site, day), (site, None), (None, day), (None, None)):
            clients[group].add(client)
    estimates = count_values(queries.approx_site_visitors(spark, traffic))
    assert Counter(row[:2] for row in estimates.elements()) == Counter(clients.keys())
    for site, day, visitors in estimates:
        assert visitors == pytest.approx(len(clients[site, day]), rel=0.05, abs=2)


def test_size_quantile_rank_error_is_within_half_a_percent(spark, traffic):
    valid_df = traffic.requests.filter("response_size >= 0")
    sizes = defaultdict(list)
    for product, day, size in count_values(
        valid_df, "product", "local_day", "response_size"
    ).elements():
        sizes[product, day].append(size)
    estimates = count_values(queries.approx_response_size_quantiles(spark, traffic))
    assert estimates.total() == 3 * len(sizes)
    for product, day, percent, requests, size in estimates:
        sorted_sizes = sorted(sizes[product, day])
        min_rank = math.floor((percent - 0.5) * requests / 100)
        max_rank = math.ceil((percent + 0.5) * requests / 100)
        assert requests == len(sorted_sizes)
        assert size in sorted_sizes[max(min_rank - 1, 0) : max_rank]


def test_reports_all_heavy_hitters_and_no_low_volume_clients(spark, traffic):
    valid_df = traffic.requests.filter("client_ip IS NOT NULL")
    counts = count_values(valid_df, "local_day", "client_ip")
    totals = count_values(valid_df, "local_day")
    reported = count_values(queries.approx_heavy_clients(spark, traffic))
    assert {row[:2] for row in reported} >= {
        key for key, count in counts.items() if count >= 0.01 * totals[key[0]]
    }
    for day, client, requests, day_requests in reported:
        assert day_requests == totals[day]
        assert counts[day, client] >= 0.005 * day_requests
        assert requests == pytest.approx(counts[day, client], abs=0.005 * day_requests)
