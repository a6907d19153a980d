"""Weighted mixing of sources into shards, where each shard is a uniform sample of the full mix.

1. Concatenate each source's documents in a seeded random order and split them into blocks with a fixed word count.
2. Convert each source's target into a block quota. Blocks are sampled in epochs, each with its own permutation.
3. Split the quotas across shards with a binary tree, using a multivariate hypergeometric sample at each node. This
   lets every shard compute its own range of each source's samples independently of the other shards.
4. Shuffle the blocks within each shard.

Sources are distributed over the mix as they would be by a global shuffle, but without a global sort. Every sample
depends only on the seed and the tree node, so results are deterministic across reruns and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from logweir.llm.arrays import to_arrow_lists, flatten_lists, parent_indices
from logweir.llm.frames import DOCUMENT_KEY, Columns, add_columns, keyed, map_partitions
from logweir.llm.words import SPLIT_ON_WHITESPACE, Words, texts_as_bytes
from logweir.scratch import materialize_as_table

# Limit source cardinality: each source has its own weight, and every shard tracks a quota per source.
MAX_SOURCES = 100_000

Source = str | None

_SOURCE_DOCUMENT_KEY = [*DOCUMENT_KEY, "source_hash"]
_DRAWS_SCHEMA = "shard long, position long, source_hash long, epoch long, block long, block_words long"


@dataclass(frozen=True)
class MeasuredCorpus:
    """A corpus with word counts per document and per source."""

    docs: DataFrame
    sizes: DataFrame
    source_sizes: dict[Source, int]
    source_hashes: dict[Source, int]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. ``pieces`` maps each position in each shard to word ranges in documents."""

    corpus: MeasuredCorpus
    targets: dict[Source, Fraction]
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return how much of each document the mix uses.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source``.
        """
        corpus = self.corpus
        source_stats = {
            "source_hash": pa.array(
                [corpus.source_hashes[source] for source in self.targets], pa.int64()
            ),
            "source_size": pa.array(
                [corpus.source_sizes[source] for source in self.targets], pa.int64()
            ),
            "target": pa.array(map(float, self.targets.values()), pa.float64()),
        }
        sampled_counts = self.pieces.groupBy(_SOURCE_DOCUMENT_KEY).agg(
            F.sum("n_words").alias("taken")
        )
        return (
            corpus.sizes.join(sampled_counts, _SOURCE_DOCUMENT_KEY, "left")
            .join(
                broadcast(
                    corpus.docs.sparkSession.createDataFrame(pa.table(source_stats))
                ),
                "source_hash",
            )
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                zeroifnull("taken").alias("taken"),
                "source",
            )
        )

    def texts(self) -> DataFrame:
        """Return the mixed text, with each shard sorted and contained in a single partition.

        Each row is the slice of a document that falls in one block: ``shard``, ``position`` (of the block in the
        shard), ``offset`` (of the slice in the block), ``doc_id``, ``source``, ``epoch``, ``first_word``, ``n_words``
        and ``text``. Concatenating one epoch's slices in ``first_word`` order reconstructs the document's text.
        """
        piece = struct("shard", "position", "offset", "epoch", "first_word", "n_words")
        pieces_by_doc = self.pieces.groupBy(_SOURCE_DOCUMENT_KEY).agg(
            collect_list(piece).alias("pieces")
        )
        joined = (
            _select_with_source_key(self.corpus.docs)
            .join(pieces_by_doc.hint("shuffle_hash"), _SOURCE_DOCUMENT_KEY)
            .dropDuplicates(_SOURCE_DOCUMENT_KEY)
        )
        sliced = add_columns(
            joined,
            _slice_texts,
            "texts array<string>",
            "text",
            "pieces.first_word",
            "pieces.n_words",
        )
        exploded = sliced.select(
            "doc_id", "source", inline(arrays_zip("pieces", "texts"))
        )
        mixed = exploded.select(
            "doc_id", "source", "pieces.*", col("texts").alias("text")
        )
        return mixed.repartition("shard").sortWithinPartitions(
            "shard", "position", "offset"
        )


def measure_sources(docs: DataFrame) -> MeasuredCorpus:
    """Count whitespace-delimited words per document and per ``source``.

    Null is treated as a separate source. Null or blank texts have size 0 and are never sampled. Rows are deduplicated
    on ``doc_id``, ``text`` and ``source``. Other columns are ignored.
    """
    word_counts = add_columns(
        _select_with_source_key(docs),
        lambda texts: [Words(texts, SPLIT_ON_WHITESPACE).counts],
        "size long",
        "text",
    )
    sizes = materialize_as_table(word_counts.drop("text").distinct())
    totals = (
        sizes.groupBy("source", "source_hash")
        .agg(F.sum("size"))
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values")
    return MeasuredCorpus(
        docs,
        sizes,
        {name: size for name, _, size in totals},
        {name: key for name, key, _ in totals},
    )


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total_words: float,
    max_epochs: float,
) -> dict[Source, Fraction]:
    """Allocate ``total_words`` across sources by weight, capping each at ``max_epochs`` times its size.

    Any excess over a cap is redistributed to the other sources. Sources without a positive weight get a target of 0.
    If every source is capped, the targets sum to less than ``total_words``.
    """
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    words_left = Fraction(total_words)
    weight_left = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            words_left * active_weights[source] / weight_left,
            Fraction(max_epochs) * sizes[source],
        )
        words_left -= targets[source]
        weight_left -= active_weights[source]
    return targets


def plan_mix(
    corpus: MeasuredCorpus,
    weights: Mapping[Source, float],
    total_words: float,
    max_epochs: float = 2,
    block_words: int = 1024,
    blocks_per_shard: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that samples exactly the targets from :func:`compute_source_targets`, rounded to whole words.

    Each epoch covers a source completely before any word is repeated. Documents are split at block boundaries.
    """
    targets = compute_source_targets(
        corpus.source_sizes, weights, total_words, max_epochs
    )
    tree = SplittingTree(
        source_hashes=np.array(
            [corpus.source_hashes[source] for source in targets], np.int64
        ),
        sizes=np.array([corpus.source_sizes[source] for source in targets], np.int64),
        wanted=np.array([round(target) for target in targets.values()], np.int64),
        block_words=block_words,
        blocks_per_shard=blocks_per_shard,
        seed=seed,
    )

    def sample_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            tree.draw(shard) for batch in batches for shard in batch["id"].to_pylist()
        )

    draws = map_partitions(
        corpus.docs.sparkSession.range(tree.shards), sample_blocks, _DRAWS_SCHEMA
    )
    block_start_in_doc = col("block") * block_words - col("start")
    first_word = greatest(block_start_in_doc, lit(0))
    # Force a shuffle hash join. Otherwise the optimizer estimates one row per shard and broadcasts the draws.
    pieces = _assign_block_offsets(corpus.sizes, block_words, seed).join(
        draws.hint("shuffle_hash"), ["source_hash", "block"]
    )
    pieces = pieces.select(
        *_SOURCE_DOCUMENT_KEY,
        "shard",
        "position",
        (first_word - block_start_in_doc).alias("offset"),
        "epoch",
        first_word.alias("first_word"),
        (least(block_start_in_doc + col("block_words"), "size") - first_word).alias(
            "n_words"
        ),
    )
    return MixPlan(corpus, targets, pieces.filter("n_words > 0"))


def hypergeometric_split(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    NumPy's built-in sampler is limited to a billion items. This takes a Bernoulli sample instead, then adds or removes
    a few random items to reach the requested size. Both steps treat all items equally, so the distribution is exact.
    """
    sampled = rng.binomial(counts, sample_size / counts.sum())
    excess = int(sampled.sum()) - sample_size
    cumulative_counts = np.cumsum(sampled if excess > 0 else counts - sampled)
    to_adjust = np.searchsorted(
        cumulative_counts,
        rng.choice(cumulative_counts[-1], abs(excess), replace=False),
        "right",
    )
    return sampled - np.sign(excess) * np.bincount(to_adjust, minlength=len(counts))


@dataclass(frozen=True)
class SplittingTree:
    """Assigns blocks to shards, given each source's target (``wanted``) and total (``sizes``) word counts.

    All shards except the last have the same number of blocks.
    """

    source_hashes: np.ndarray
    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    blocks_per_shard: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """The number of blocks to sample from each source."""
        epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return epochs * self._blocks_for(self.sizes) + self._blocks_for(remainder)

    @property
    def shards(self) -> int:
        """The number of shards."""
        return math.ceil(self.quotas.sum() / self.blocks_per_shard)

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of blocks per source assigned to earlier shards and to ``shard``."""
        low, high, counts = 0, self.shards, self.quotas
        offsets = np.zeros_like(counts)
        while high - low > 1:
            mid = (low + high) // 2
            left_counts = hypergeometric_split(
                counts, (mid - low) * self.blocks_per_shard, self._random(0, low, high)
            )
            if shard < mid:
                high, counts = mid, left_counts
            else:
                low = mid
                counts = counts - left_counts
                offsets = offsets + left_counts
        return offsets, counts

    def draw(self, shard: int) -> Columns:
        """Sample the blocks for ``shard`` and assign each a shuffled position."""
        offsets, counts = self.share(shard)
        blocks = [
            self._blocks(source, offsets[source] + np.arange(counts[source]))
            for source in np.flatnonzero(counts)
        ]
        positions = self._random(1, shard).permutation(counts.sum())
        columns = map(np.concatenate, zip(*blocks))
        return (
            np.full(len(positions), shard),
            positions,
            np.repeat(self.source_hashes, counts),
            *columns,
        )

    def _blocks(
        self, source: int, draw_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the epoch, block index and word limit of each draw. A partial block comes last in every epoch."""
        size = int(self.sizes[source])
        n_full_blocks = size // self.block_words
        epochs, steps = np.divmod(draw_indices, self._blocks_for(size))
        max_words = np.minimum(
            self.block_words,
            self.wanted[source] - epochs * size - steps * self.block_words,
        )
        blocks = steps.copy()
        for epoch in set(epochs[steps < n_full_blocks].tolist()):
            mask = (epochs == epoch) & (steps < n_full_blocks)
            blocks[mask] = _affine_permute(
                steps[mask], n_full_blocks, self._random(2, source, epoch)
            )
        return epochs, blocks, max_words

    def _blocks_for(self, n_words: np.ndarray | int) -> np.ndarray | int:
        return (n_words + self.block_words - 1) // self.block_words

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, *stream_key])


def _affine_permute(
    indices: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply a random affine permutation of ``range(size)``. This is sufficient as documents are already shuffled."""
    factor, shift = rng.integers(size, size=2).tolist()
    while math.gcd(factor, size) != 1:
        factor += 1
    return ((indices.astype(object) * factor + shift) % size).astype(np.int64)


def _select_with_source_key(docs: DataFrame) -> DataFrame:
    source = col("source").cast("string")
    return keyed(
        docs, "doc_id", source.alias("source"), xxhash64(source).alias("source_hash")
    )


def _assign_block_offsets(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per document and ``block`` it overlaps, with the document's ``start`` word offset in its source.

    The cumulative sum is computed in hash buckets, so no window partition exceeds about the square root of the total
    row count.
    """

    def exclusive_cumsum(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_key = ["source_hash", "stretch"]
    doc_hash = xxhash64(lit(seed), *DOCUMENT_KEY)
    docs = sizes.filter("size > 0").withColumn(
        "stretch", pmod(doc_hash, lit(math.isqrt(sizes.count()) + 1))
    )
    totals = docs.groupBy(bucket_key).agg(F.sum("size").alias("size"))
    bucket_offsets = totals.select(
        *bucket_key,
        exclusive_cumsum(Window.partitionBy("source_hash").orderBy("stretch")),
    )
    local_offsets = docs.withColumn(
        "within",
        exclusive_cumsum(
            Window.partitionBy(bucket_key).orderBy(doc_hash, *DOCUMENT_KEY)
        ),
    )
    start = col("before") + col("within")
    blocks = sequence(
        floor(start / block_words), floor((start + col("size") - 1) / block_words)
    )
    with_offsets = local_offsets.join(
        bucket_offsets.toDF(*bucket_key, "before"), bucket_key
    )
    return with_offsets.select(
        *_SOURCE_DOCUMENT_KEY,
        "size",
        start.alias("start"),
        explode(blocks).alias("block"),
    )


def _slice_texts(texts: pa.Array, first_words: pa.Array, lengths: pa.Array) -> Columns:
    """Slice texts by word range, keeping trailing whitespace. A text's first slice also keeps leading whitespace."""
    words = Words(texts, SPLIT_ON_WHITESPACE)
    text_bytes = texts_as_bytes(texts)
    start_words, offsets = flatten_lists(first_words)
    text_indices = parent_indices(offsets)

    def to_byte_offsets(word_indices: np.ndarray) -> list[int]:
        starts = np.append(words.starts, len(words.data))[
            words.bounds[text_indices] + word_indices
        ]
        return np.where(
            word_indices > 0, starts - words.text_starts[text_indices], 0
        ).tolist()

    starts = to_byte_offsets(start_words.to_numpy())
    ends = to_byte_offsets(start_words.to_numpy() + lengths.flatten().to_numpy())
    slices = [
        text_bytes[index][start:end]
        for index, start, end in zip(text_indices.tolist(), starts, ends)
    ]
    return [to_arrow_lists(pa.array(slices, pa.binary()).view(pa.string()), offsets)]
