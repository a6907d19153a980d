"""Test the operators that split large groups against naive reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, combinations, groupby
from random import Random

import pytest
from pyspark.sql.functions import expr

from logweir.operators import graphs, groups, itemsets, ordered, percentiles
from tests.building import create_df, count_values

parametrize_chunk_sizes = pytest.mark.parametrize(
    "chunk", ["time", "time div 7", "time div 1000"]
)


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[tuple[int, int | None]]]:
    """Return time-ordered (time, value) pairs for a hot key, a null key and a single-row key."""
    rng = Random(3)
    sizes = {"hot": 150, None: 20, "single": 1}
    return {
        key: [
            (time, rng.choice((1, 1, 1, -2, None)))
            for time in sorted(rng.sample(range(200), size))
        ]
        for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    return create_df(
        spark,
        [(key, *row) for key in series for row in series[key]],
        "key string, time int, value int",
    )


@parametrize_chunk_sizes
def test_previous_row_is_found_across_chunks(rows, series, chunk):
    result_df = ordered.with_previous_row(
        rows, ["key"], "time", expr(chunk), ["time", "value"]
    )
    assert count_values(
        result_df, "key", "time", "previous.time", "previous.value"
    ) == Counter(
        (key, row[0], *previous)
        for key in series
        for row, previous in zip(series[key], [(None, None), *series[key]])
    )


@parametrize_chunk_sizes
def test_running_total_accumulates_across_chunks(rows, series, chunk):
    result_df = ordered.with_running_total(
        rows.fillna(0), ["key"], "time", expr(chunk), "value"
    )
    assert count_values(result_df, "key", "time", "running_total") == Counter(
        (key, time, total)
        for key in series
        for (time, _), total in zip(
            series[key], accumulate(value or 0 for _, value in series[key])
        )
    )


@parametrize_chunk_sizes
def test_run_length_encode_merges_runs_across_chunks(rows, series, chunk):
    expected = Counter()
    for key in series:
        runs = [list(run) for _, run in groupby(series[key], lambda row: row[1])]
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        expected.update(
            (key, run[0][0], end, run[0][1], len(run))
            for run, end in zip(runs, next_starts)
        )
    assert (
        count_values(
            ordered.run_length_encode(rows, "key", "time", expr(chunk), ["value"])
        )
        == expected
    )


@parametrize_chunk_sizes
def test_sum_by_state_uses_state_as_of_fact_time(spark, rows, series, chunk):
    changes = [
        (time, state)
        for (time, _), state in zip(series["hot"][10::29], ("a", None, "b", "a", "c"))
    ]
    states_df = create_df(spark, changes, "time int, s string").selectExpr(
        "'hot' AS key", "time", "struct(s) AS state"
    )
    facts_df = rows.selectExpr("key", "time", "1 AS n")
    result_df = ordered.sum_by_state(
        facts_df, states_df, "key", "time", expr(chunk), ["n"]
    )

    def get_state_as_of(key, time):
        prior_states = [
            (True, state) for start, state in changes if key == "hot" and start <= time
        ]
        return prior_states[-1] if prior_states else (False, None)

    expected = Counter(
        (key, *get_state_as_of(key, time)) for key in series for time, _ in series[key]
    )
    assert count_values(result_df, "key", "state IS NOT NULL", "state.s", "n") == {
        (*group, n): 1 for group, n in expected.items()
    }


@pytest.mark.parametrize("broadcast_bytes", [0, percentiles.BROADCAST_BYTES])
def test_percentiles_are_exact_over_full_bigint_range(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(percentiles, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(5)
    values = {
        "wide": [
            rng.randint(-(2**63), 2**63 - 1) >> rng.randrange(64) for _ in range(400)
        ],
        "tied": [0] * 99 + [1],
        None: [7],
    }
    df = create_df(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value bigint",
    )
    result_df = percentiles.exact_percentiles(
        df, ["key"], "value", {"p50": 50, "p99": 99}
    )
    assert set(count_values(result_df)) == {
        (
            key,
            len(group),
            *(
                sorted(group)[math.ceil(len(group) * percent / 100) - 1]
                for percent in (50, 99, 100)
            ),
        )
        for key, group in values.items()
    }


def test_top_n_breaks_ties_by_member_and_includes_nulls_in_total(spark):
    amounts = [
        ("g", "c", 2),
        ("g", "b", 2),
        ("g", "a", 1),
        ("g", None, 5),
        (None, "z", 3),
    ]
    result_df = groups.top_n_per_group(
        create_df(spark, amounts, "key string, member string, n int"),
        ["key"],
        "member",
        "n",
        places=2,
    )
    assert set(count_values(result_df)) == {
        ("g", "b", 2, 1, 0.2),
        ("g", "c", 2, 2, 0.2),
        (None, "z", 3, 1, 1.0),
    }


def test_replicate_rows_repeats_each_row_by_its_count(spark):
    counts = {"once": 1, "one block": 10_000, "more": 25_001}
    assert (
        count_values(
            groups.replicate_rows(
                create_df(spark, counts.items(), "key string, n bigint"), "n"
            ),
            "key",
        )
        == counts
    )


def test_page_rank_matches_reference_power_iteration(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("d", "a", 5), ("e", "f", 1)]
    out_weights = {
        node: sum(weight for source, _, weight in edges if source == node)
        for node in "abcdef"
    }
    scores = dict.fromkeys(out_weights, 1 / 6)
    for _ in range(4):
        contributions = dict.fromkeys(
            scores, sum(scores[node] for node in scores if not out_weights[node]) / 6
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {node: 0.15 / 6 + 0.85 * contributions[node] for node in scores}
    result_df = graphs.page_rank(
        create_df(spark, edges, "source string, target string, weight bigint"), 4, 0.85
    )
    assert dict(result_df.select("node", "score").collect()) == pytest.approx(scores)


def test_connected_components_handles_long_chain_and_star(spark):
    chain = Random(7).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 40)),
        (2, 1),
        (1, 2),
    ]
    expected = (
        dict.fromkeys(chain, 100)
        | dict.fromkeys([50, *range(10, 40)], 10)
        | {1: 1, 2: 1}
    )
    assert (
        dict(
            graphs.connected_components(
                create_df(spark, edges, "one int, other int")
            ).collect()
        )
        == expected
    )


def test_link_depth_is_shortest_path_within_each_graph(spark):
    edges = [
        ("large", *edge) for edge in ("/a", "ab", "bc", "ac", "cd", "d/", "dd", "xy")
    ] + [("small", "/", "d")]
    result_df = graphs.link_depths(
        create_df(spark, edges, "graph string, source string, target string"), "/"
    )
    assert count_values(result_df) == Counter(
        [*zip(["large"] * 4, "abcd", (1, 2, 2, 3)), ("small", "d", 1)]
    )


def test_link_depths_stay_minimal_across_iterations_with_back_edges_and_shortcut(spark):
    chain = [(page, page + 1) for page in range(12)]
    edges = [
        ("site", str(source), str(target))
        for source, target in (*chain, *map(reversed, chain), (3, 8))
    ]
    result_df = graphs.link_depths(
        create_df(spark, edges, "graph string, source string, target string"), "0"
    )
    depths = (1, 2, 3, 4, 5, 6, 5, 4, 5, 6, 7, 8)
    assert count_values(result_df, "node", "depth") == Counter(
        (str(page), depth) for page, depth in enumerate(depths, 1)
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = Random(11)
    baskets = [
        sorted(rng.sample("abcdefghij", rng.randrange(7))) for _ in range(80)
    ] + [list("abcde")] * 40
    counts = Counter(
        "".join(items)
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(basket, size)
    )
    result_df = itemsets.frequent_itemsets(
        create_df(spark, zip(baskets), "items array<string>"), min_baskets=5, max_size=4
    )
    assert count_values(
        result_df, "array_join(members.item, '')", "baskets"
    ) == Counter((items, count) for items, count in counts.items() if count >= 5)
