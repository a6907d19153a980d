"""Tests for source mixing: per-source targets, the splitting tree's distribution and lossless text round trips."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from logweir.llm.mixing import (
    SplittingTree,
    hypergeometric_split,
    measure_sources,
    plan_mix,
    compute_source_targets,
)
from logweir.llm.queries import source_mix, plan_standard_mix
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    random_text,
    load_sample_docs,
    split_on_whitespace,
)


def test_redistributes_excess_from_capped_sources():
    sizes = {"a": 10, "b": 40, "c": 500, None: 0, "d": 9}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert compute_source_targets(sizes, weights, 200, 2) == {
        "a": 20,
        "b": 80,
        "c": 100,
        None: 0,
        "d": 0,
    }
    assert compute_source_targets(sizes, weights, 30, 1)["b"] == Fraction(40, 3)
    assert sum(compute_source_targets(sizes, weights, 10**6, 2).values()) == 1100


def test_split_follows_hypergeometric_distribution():
    counts = np.array([2, 0, 3, 5])
    rng = np.random.default_rng(0)
    observed = Counter(
        tuple(hypergeometric_split(counts, 4, rng)) for _ in range(10_000)
    )
    for draw, frequency in observed.items():
        assert frequency / 10_000 == pytest.approx(
            math.prod(map(math.comb, counts, draw)) / math.comb(10, 4), abs=0.015
        )
        assert sum(draw) == 4 and (np.array(draw) <= counts).all()


def test_adjacent_shards_get_contiguous_ranges_in_large_mix():
    sizes = np.array([10**13, 5 * 10**12, 77])
    tree = SplittingTree(
        np.arange(3),
        sizes,
        sizes * 3 // 2,
        block_words=1024,
        blocks_per_shard=256,
        seed=0,
    )
    offsets, block_counts = tree.share(tree.shards // 2 - 1)
    assert (
        block_counts.sum() == 256
        and (offsets + block_counts == tree.share(tree.shards // 2)[0]).all()
    )
    assert (sum(tree.share(tree.shards - 1)) == tree.quotas).all()


def test_mix_meets_targets_and_round_trips_text(spark):
    docs = [
        *(
            Doc(i, f" {random_text(i, 5 + 7 * i % 90)}\n", source="abc"[i % 3])
            for i in range(90)
        ),
        *EDGE_CASE_DOCS,
    ]
    corpus = measure_sources(create_docs_df(spark, docs, ["taken", "shard", "pieces"]))
    mix = plan_mix(
        corpus,
        {"a": 9, "b": 2, "c": 0.5, None: 9, "web": 3},
        9000,
        block_words=16,
        blocks_per_shard=50,
    )
    rows = mix.texts().collect()

    words_by_source = Counter()
    chunks = defaultdict(list)
    blocks = defaultdict(list)
    for row in rows:
        assert len(split_on_whitespace(row.text)) == row.n_words
        assert (
            row.offset
            == sum(previous.n_words for previous in blocks[row.shard, row.position])
            <= 16 - row.n_words
        )
        blocks[row.shard, row.position].append(row)
        chunks[row.doc_id, row.epoch].append((row.first_word, row.text))
        words_by_source[row.source] += row.n_words
    assert words_by_source == {
        source: round(target) for source, target in mix.targets.items()
    }
    for doc in docs[:90]:
        for epoch in range({"a": 2, "b": 1, "c": 0}[doc.source]):
            assert (
                "".join(text for _, text in sorted(chunks[doc.doc_id, epoch]))
                == doc.text
            )
    assert sorted(blocks) == [
        divmod(block_index, 50) for block_index in range(len(blocks))
    ]
    assert all(
        len({blocks[shard, i][0].source for i in range(25)}) >= 3
        for shard in range(len(blocks) // 50)
    )

    usage = mix.usage().collect()
    assert len(usage) == len(set(docs)) and sum(row.taken for row in usage) == sum(
        words_by_source.values()
    )


@pytest.mark.parametrize("docs", [(), EDGE_CASE_DOCS[:3]], ids=["empty", "wordless"])
def test_corpus_without_words_produces_empty_mix(spark, docs):
    mix = plan_standard_mix(create_docs_df(spark, docs))
    assert [row.taken for row in mix.usage().collect()] == [0] * len(
        docs
    ) and mix.texts().isEmpty()


def test_job_meets_word_targets_and_is_deterministic(spark, sample_dir):
    docs = load_sample_docs(sample_dir)
    rows = sorted(source_mix(spark, sample_dir).collect())
    assert [(row.doc_id, row.size) for row in rows] == sorted(
        (doc.doc_id, len(split_on_whitespace(doc.text))) for doc in docs
    )
    assert rows == sorted(
        plan_standard_mix(create_docs_df(spark, docs[::-1])).usage().collect()
    )

    sizes = {
        name: sum(row.size for row in rows if row.source == name)
        for name in sorted({row.source for row in rows})
    }
    weights, targets = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sizes)}, {}
    while weights:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 2 * sizes[name]
            for name in weights
            if words_per_weight * weights[name] > 2 * sizes[name]
        }
        targets |= capped or {
            name: words_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    for name, target in targets.items():
        assert sum(row.taken for row in rows if row.source == name) == pytest.approx(
            target, abs=0.5
        )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.target // row.source_size * row.size <= row.taken <= 2 * row.size
