"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Identical texts are deduplicated into a single shingle set.
2. Sets with too many shingles that occur in no other set cannot meet the threshold and are pruned.
3. Each remaining set is compared with the *leaders* (representative sets) of a few of its PartEnum signatures. This
   connects a cluster of near-duplicates with about one comparison per member.
4. All signatures are then matched, but only between sets in different components. This finds every edge that could
   merge two components without enumerating the pairs within a component.
5. Oversized signature buckets are not expanded into pairs. Most sets can safely skip these signatures. Those that
   cannot, such as variants of one text that fall just below the threshold, are matched on their rarest shingles
   instead, which is also exact.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    unhex,
)

from logweir.llm.arrays import (
    to_arrow_lists,
    lengths_to_offsets,
    run_start_mask,
    distinct,
    distinct_per_list,
    mix64,
    stable_argsort,
    sum_by_key,
)
from logweir.llm.blocks import BLOCK_SCHEMA, KeySpace, reduce_shards
from logweir.llm.frames import Columns, add_columns, left_join_by_key, map_slices, text
from logweir.llm.partenum import SIGNATURE_SCHEMA, PartEnum
from logweir.llm.words import LOWER_SPLIT_ON_WHITESPACE, Words
from logweir.operators.graphs import connected_components
from logweir.scratch import Materializer, materialize_as_table, working_tables

_LEADER_PARTS = 4
_MAX_PAIRWISE_BUCKET_SIZE = 6
_TEXT_BYTES_PER_SORT = 2 << 20

# Shingles are counted by a truncated hash with this many more bits than the total shingle count requires. Collisions
# make about 1 in 256 falsely appear shared, which at worst keeps an extra set in the join.
_SPARE_HASH_BITS = 8


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Cluster near-duplicates, adding ``n_shingles``, ``component_id`` and ``component_size`` to ``docs``.

    Text is split on whitespace and ASCII letters are lowercased. Each document is represented by its set of
    ``shingle_words``-word shingles, as 64-bit hashes; a shorter text is a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``percent`` percent. ``component_id`` is the minimum ``doc_id`` in a document's
    connected component, including its own, and ``component_size`` is the component's row count. Null IDs are ignored
    when taking the minimum. Null or blank texts have no shingles and no links.
    """
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    digest = unhex(sha2(text(), 256))
    with working_tables(docs.sparkSession) as store:
        deduped = docs.groupBy(text().alias("text")).agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
        with_sizes = add_columns(
            deduped,
            lambda text_batch: [
                np.diff(_compute_shingles(text_batch, shingle_words)[1])
            ],
            "size long",
            "text",
        )
        id_columns = {"digest": digest, "set_id": monotonically_increasing_id()}
        texts = store(with_sizes.filter("size > 0").withColumns(id_columns))
        sets = store(_find_duplicate_candidates(texts, shingle_words, percent, store))
        members = store(
            reduce(
                _merged,
                _find_component_merges(sets, PartEnum(percent), store),
                _as_singleton_components(texts.drop("text")),
            )
        )
        component_aggs = F.min("first_id").alias("component_id"), F.sum("rows").alias(
            "component_size"
        )
        grouped = members.join(
            store(members.groupBy("component").agg(*component_aggs)), "component"
        )
        assignments = grouped.select(
            "digest", col("size").alias("n_shingles"), "component_id", "component_size"
        )
        assignments = materialize_as_table(assignments)
    singleton_defaults = {
        "n_shingles": lit(0),
        "component_id": col("doc_id"),
        "component_size": lit(1),
    }
    joined = left_join_by_key(docs, assignments, {"digest": digest})
    return joined.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return the rows of :func:`group_near_duplicates` with their component's minimum ``doc_id``, keeping ties."""
    return group_near_duplicates(docs, shingle_words, percent).filter(
        col("doc_id").eqNullSafe(col("component_id"))
    )


def _compute_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and the per-text offsets."""
    words = Words(texts, LOWER_SPLIT_ON_WHITESPACE)
    starts, hashes = words.windows(length)
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < length))
    short_hashes = np.zeros(len(short_indices), np.uint64)
    for count in distinct(words.counts[short_indices]):
        mask = words.counts[short_indices] == count
        short_hashes[mask] = words.window_hashes(
            words.bounds[short_indices[mask]], count
        )
    hashes = np.insert(
        hashes, np.searchsorted(starts, words.bounds[short_indices]), short_hashes
    )
    return distinct_per_list(
        hashes.view(np.int64),
        lengths_to_offsets(np.maximum(words.counts - length + 1, words.counts > 0)),
    )


def _find_duplicate_candidates(
    texts: DataFrame, shingle_words: int, percent: int, store: Materializer
) -> DataFrame:
    """Return the sets, with their ``shingles``, whose ``shared`` shingle count is high enough to meet the threshold."""
    total_shingles, set_count = texts.agg(F.sum("size"), F.count("*")).first()
    shingle_space = KeySpace(
        min((total_shingles or 0).bit_length() + _SPARE_HASH_BITS, 64),
        total_shingles or 0,
    )
    set_space = KeySpace(64, max((total_shingles or 0) // 8, set_count))

    def build_postings(text_batch: pa.Array, set_ids: pa.Array) -> Columns:
        """Pair each shingle with ``2 * set_id``, setting the low bit if the shingle is shared within this batch."""
        shingles, offsets = _compute_shingles(text_batch, shingle_words)
        keys = mix64(shingles) >> (64 - shingle_space.bits)
        order = stable_argsort(keys)
        keys = keys[order]
        tagged_ids = np.repeat(2 * set_ids.to_numpy(), np.diff(offsets))[order]
        tagged_ids += _is_repeated(keys)
        # One occurrence is enough to detect sharing across tasks. Salt the rest so common shingles do not skew a shard.
        duplicate_indices = np.flatnonzero(~run_start_mask(keys))
        keys[duplicate_indices] = mix64(
            keys[duplicate_indices] + mix64(tagged_ids[duplicate_indices])
        ) >> (64 - shingle_space.bits)
        order = np.argsort(keys, kind="stable")
        return shingle_space.blocks(keys[order], tagged_ids[order])

    def count_shared(keys: np.ndarray, tagged_ids: np.ndarray) -> Columns:
        is_shared = _is_repeated(keys) | (tagged_ids & 1 == 1)
        return set_space.blocks(
            *np.unique(set_space.spread(tagged_ids[is_shared] >> 1), return_counts=True)
        )

    def sum_counts(keys: np.ndarray, counts: np.ndarray) -> Columns:
        return sum_by_key(set_space.unspread(keys), counts)

    def list_shingles(text_batch: pa.Array) -> Columns:
        return [to_arrow_lists(*_compute_shingles(text_batch, shingle_words))]

    postings = map_slices(
        texts.select("text", "set_id"),
        build_postings,
        BLOCK_SCHEMA,
        _TEXT_BYTES_PER_SORT,
    )
    shared_counts = reduce_shards(
        reduce_shards(postings, count_shared, BLOCK_SCHEMA),
        sum_counts,
        "set_id long, shared long",
    )
    candidates = shared_counts.join(texts.select("set_id", "size"), "set_id").filter(
        f"100 * shared >= {percent} * size"
    )
    candidate_texts = texts.select("set_id", "text").join(
        store(candidates).hint("shuffle_hash"), "set_id"
    )
    return add_columns(
        candidate_texts, list_shingles, "shingles array<long>", "text"
    ).drop("text")


def _is_repeated(sorted_keys: np.ndarray) -> np.ndarray:
    is_first = run_start_mask(sorted_keys)
    return ~(is_first & np.roll(is_first, -1))


def _find_component_merges(
    sets: DataFrame, scheme: PartEnum, store: Materializer
) -> list[DataFrame]:
    """Return two ``node`` to ``component`` mappings: one clusters sets by leader, the next merges those clusters."""
    singletons = _as_singleton_components(sets)
    leader_merges = connected_components(
        _links(_leader_pairs(sets, scheme, store), singletons, scheme.percent)
    )
    grouped = store(_merged(singletons, leader_merges))
    cross_edges = _links(
        _cross_component_pairs(grouped, scheme, store), grouped, scheme.percent
    )
    return [leader_merges, connected_components(cross_edges.distinct())]


def _as_singleton_components(sets: DataFrame) -> DataFrame:
    return sets.withColumn("component", col("set_id"))


def _merged(sets: DataFrame, merges: DataFrame) -> DataFrame:
    joined = sets.join(merges.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _leader_pairs(sets: DataFrame, scheme: PartEnum, store: Materializer) -> DataFrame:
    """Pair sets with each signature's leader: the set with the fewest unshared shingles, likely the original."""
    leader_rank = shiftleft(col("size") - col("shared"), 32) + F.hash("set_id")
    compute_signatures = partial(scheme.sign, parts=_LEADER_PARTS)
    signatures = store(
        map_slices(
            sets.select("shingles", "set_id", leader_rank),
            compute_signatures,
            f"{SIGNATURE_SCHEMA}, other long, odd long",
        )
    )
    leaders = signatures.groupBy("signature").agg(
        min_by("other", "odd").alias("one"), F.count("*").alias("holders")
    )
    return signatures.join(store(leaders.filter("holders > 1")), "signature").filter(
        "one != other"
    )


def _cross_component_pairs(
    sets: DataFrame, scheme: PartEnum, store: Materializer
) -> DataFrame:
    """Return candidate pairs of sets from different components, with no false negatives."""
    id_columns = ["set_id", "component"]
    signatures = map_slices(
        sets.select("shingles", *id_columns),
        scheme.sign,
        f"{SIGNATURE_SCHEMA}, set_id long, component long",
    )
    bucket_aggs = F.count("*").alias("holders"), (
        F.min("component") < F.max("component")
    ).alias("contested")
    cross_buckets = store(
        signatures.groupBy("signature")
        .agg(*bucket_aggs)
        .filter("contested")
        .drop("contested")
    )
    postings = store(signatures.join(cross_buckets, "signature"))
    is_oversized = col("holders") > _MAX_PAIRWISE_BUCKET_SIZE

    members = sort_array(collect_list(struct(*id_columns))).alias("holders")
    small_buckets = (
        postings.filter(~is_oversized)
        .groupBy("signature")
        .agg(members)
        .select("holders")
        .distinct()
    )
    pairs = small_buckets.withColumn("one", explode("holders")).withColumn(
        "other", explode("holders")
    )
    signature_pairs = pairs.filter("one.component < other.component").select(
        "one.set_id", "other.set_id"
    )

    fallback_sets = (
        postings.filter(is_oversized)
        .groupBy("set_id", "band", "spare")
        .count()
        .filter("count > spare")
    )
    return _positional_filter_pairs(
        sets.join(fallback_sets, "set_id", "semi"), scheme.percent, store
    ).union(signature_pairs)


def _positional_filter_pairs(
    sets: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Return candidate pairs from different components using the positional filter of Xiao et al. (2008).

    The overlap of two sets is bounded by each set's ``rest``: its shingle count from their rarest common shingle
    onward. Candidates are filtered by (shingle, size, rest) group, then by component, and only then expanded into sets.
    """
    postings = sets.select(
        "set_id", "component", "size", explode("shingles").alias("shingle")
    )
    frequencies = store(postings.groupBy("shingle").count().filter("count > 1"))
    suffix_length = (
        row_number()
        .over(Window.partitionBy("set_id").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    ranked = postings.join(frequencies, "shingle").select(
        "shingle", "size", suffix_length.alias("rest"), "component", "set_id"
    )
    prefixes = store(ranked.filter(100 * col("rest") >= percent * col("size")))

    group_keys = ["shingle", "other_size", "other_rest"]
    other_prefixes = prefixes.toDF(*group_keys, "other_component", "other")
    prefix_groups = other_prefixes.groupBy(group_keys).agg(
        F.max("other_component").alias("last_component")
    )
    is_candidate = _meets_jaccard_threshold(
        least("rest", "other_rest"), col("size") + col("other_size"), percent
    )
    return (
        prefixes.join(prefix_groups, "shingle")
        .filter(is_candidate & (col("component") < col("last_component")))
        .join(other_prefixes.drop("other").distinct(), group_keys)
        .filter("component < other_component")
        .join(other_prefixes, [*group_keys, "other_component"])
        .select(col("set_id").alias("one"), "other")
    )


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return component edges for the set pairs that meet the threshold. Both use the columns ``one`` and ``other``."""
    shingle_sets = sets.select("set_id", "component", "size", "shingles")
    joined = (
        pairs.select("one", "other")
        .distinct()
        .join(shingle_sets.withColumnRenamed("set_id", "one"), "one")
        .join(
            shingle_sets.toDF(
                "other", "other_component", "other_size", "other_shingles"
            ),
            "other",
        )
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    similar_pairs = joined.filter(
        _meets_jaccard_threshold(overlap, col("size") + col("other_size"), percent)
    )
    return similar_pairs.select("component", "other_component").toDF("one", "other")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    return (100 + percent) * overlap >= percent * total_size
