"""Tests for tokenization, hash lookups and packed blocks against plain Python references."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, substring

from logweir.llm.arrays import HashIndex, stable_argsort, sum_by_key
from logweir.llm.blocks import BLOCK_SCHEMA, KeySpace, reduce_shards
from logweir.llm.frames import apply_preserving_columns, map_slices
from logweir.llm.words import SPLIT_ON_WHITESPACE, LOWER_SPLIT_ON_PUNCTUATION, Words
from tests.llm.corpora import (
    Doc,
    ascii_lower,
    create_docs_df,
    collect_checked_rows,
    ngrams,
    split_on_whitespace,
)

TEXTS = st.lists(st.none() | st.text("abAB é語\x00\t\n,_", max_size=60), max_size=6)
HASHES = st.integers(0, 2**64 - 1) | st.sampled_from([0, 1, 2, 2**64 - 2, 2**64 - 1])


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    whitespace_tokens = [split_on_whitespace(text) for text in texts]
    normalized_tokens = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    for split_mode, expected in (
        (SPLIT_ON_WHITESPACE, whitespace_tokens),
        (LOWER_SPLIT_ON_PUNCTUATION, normalized_tokens),
    ):
        words = Words(pa.array(texts, pa.string()), split_mode)
        assert words.counts.tolist() == [len(tokens) for tokens in expected]
        assert [
            bytes(words.data[start:end]).decode()
            for start, end in zip(words.starts, words.ends)
        ] == sum(expected, [])


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_window_hashes_match_iff_windows_are_equal(texts, length):
    words = Words(pa.array(texts + texts, pa.string()), SPLIT_ON_WHITESPACE)
    expected = [
        ngram
        for text in texts + texts
        for ngram in ngrams(split_on_whitespace(text), length)
    ]
    starts, hashes = words.windows(length)
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))
    assert (words.window_hashes(starts, length) == hashes).all()


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * i + "b" + "a" * (length - i)
        for length in range(40)
        for i in range(length + 1)
    ]
    assert len(set(Words(pa.array(variants), SPLIT_ON_WHITESPACE).hashes)) == len(
        variants
    )


@settings(deadline=None)
@given(st.sets(HASHES), st.lists(HASHES))
def test_hash_index_finds_only_indexed_hashes(indexed, probes):
    indexed = sorted(indexed)
    positions = HashIndex(np.array(indexed, np.uint64)).find(
        np.array(indexed + probes, np.uint64)
    )
    assert positions.tolist() == [
        indexed.index(value) if value in indexed else -1 for value in indexed + probes
    ]


@given(st.lists(st.integers(0, 5)) | st.lists(HASHES))
def test_argsort_is_stable(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_block_shuffle_preserves_sums_by_key(spark):
    rng = np.random.default_rng(0)
    numbers = np.append(rng.integers(0, 300, 2000), [0, 2**63 - 1])
    values = rng.integers(-(2**55), 2**55, len(numbers)) >> rng.integers(
        0, 56, len(numbers)
    )
    key_space = KeySpace(64, pairs=20 << 19)

    def pack_blocks(_, slice_numbers, slice_values):
        keys = key_space.spread(slice_numbers.to_numpy())
        order = stable_argsort(keys)
        return key_space.blocks(keys[order], slice_values.to_numpy()[order])

    input_df = spark.createDataFrame(
        pa.table({"text": ["x"] * len(numbers), "number": numbers, "value": values})
    )
    blocks_df = map_slices(input_df, pack_blocks, BLOCK_SCHEMA, slice_bytes=100)
    sums_df = reduce_shards(
        blocks_df,
        lambda keys, shard_values: sum_by_key(key_space.unspread(keys), shard_values),
        "number long, total long",
    )
    assert sorted(sums_df.collect()) == sorted(
        input_df.groupBy("number").sum("value").collect()
    )


def test_apply_preserving_columns_restores_values_and_updates_n_chars(spark):
    docs_df = create_docs_df(
        spark, [Doc(1, "äb c"), Doc(2, "d"), Doc(3, None), Doc(4, "e")], ["flag"]
    )
    docs_df = docs_df.withColumn("n_chars", lit(99))

    def truncate_and_filter(df):
        return df.withColumns(
            {"text": substring("text", 1, 2), "flag": col("doc_id") < 4}
        ).filter("flag")

    result_df = apply_preserving_columns(docs_df, truncate_and_filter)
    assert result_df.dtypes == docs_df.dtypes
    actual = sorted(
        (row["doc_id"], row["text"], row["n_chars"], row["flag"])
        for row in collect_checked_rows(result_df)
    )
    assert actual == [(1, "äb", 2, "mine"), (2, "d", 99, "mine"), (3, None, 99, "mine")]
