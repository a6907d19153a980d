"""Frequent itemset mining with a maximum itemset size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from logweir.operators.columns import union_all
from logweir.scratch import materialize, materialize_as_table


def _filter_min_support(df: DataFrame, key: str, min_baskets: int) -> DataFrame:
    support_counts = df.groupBy(key).agg(F.sum("weight").alias("baskets"))
    return support_counts.filter(col("baskets") >= min_baskets)


def _candidate_extensions(prefixes: DataFrame) -> DataFrame:
    """Return one row per ``item`` that can extend a ``prefix``, with its ``origin`` and candidate itemset ``ids``."""
    extended = prefixes.select(
        "origin", "prefix", "weight", explode("later").alias("item")
    )
    return extended.withColumn("ids", array_append("prefix", col("item")))


def _grow_prefixes(extensions: DataFrame) -> DataFrame:
    """Build the next level of prefixes from frequent extensions, merging duplicates and summing their weights.

    A new prefix's suffix (``later``) contains only items that were frequent extensions of its parent prefix.
    """
    siblings = extensions.groupBy("origin", "prefix", "weight").agg(
        sort_array(collect_list("item")).alias("items")
    )
    prefix = array_append("prefix", col("item"))
    suffix = F.slice("items", col("position") + 2, size("items"))
    return materialize(
        siblings.select("*", posexplode("items").alias("position", "item"))
        .filter(col("position") + 1 < size("items"))
        .groupBy(prefix.alias("prefix"), suffix.alias("later"))
        .agg(F.sum("weight").alias("weight"))
        .withColumn("origin", monotonically_increasing_id())
    )


def frequent_itemsets(baskets: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` baskets.

    Each basket's ``items`` must be sorted and distinct. The result has the itemset's support count (``baskets``)
    and its ``members``, each a struct of an ``item`` and that item's own support count (``baskets``).

    Uses an Apriori-style level-wise search (Agrawal and Srikant, 1994) because Spark's FP-growth cannot limit itemset
    size: a frequent 40-item basket would produce a trillion itemsets. Identical baskets are merged and infrequent
    items pruned first. Items are then encoded as integer IDs, each level is materialized once, and only frequent
    itemsets are extended.
    """
    weighted_baskets = baskets.groupBy("items").agg(count("*").alias("weight"))
    indexed_baskets = materialize(
        weighted_baskets.withColumn("origin", monotonically_increasing_id())
    )
    basket_items = indexed_baskets.select(
        "origin", "weight", explode("items").alias("name")
    )
    frequent_items = _filter_min_support(basket_items, "name", min_baskets)
    item_lookup = materialize_as_table(
        frequent_items.withColumn("item", monotonically_increasing_id())
    )

    frequent_extensions = basket_items.join(item_lookup, "name").withColumn(
        "prefix", array().cast("array<long>")
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _candidate_extensions(_grow_prefixes(frequent_extensions))
        levels.append(
            materialize_as_table(_filter_min_support(candidates, "ids", min_baskets))
        )
        frequent_extensions = candidates.join(levels[-1], "ids", "left_semi")

    members = item_lookup.select(
        "item", struct(col("name").alias("item"), "baskets").alias("member")
    )
    grouped = (
        union_all(levels)
        .withColumn("item", explode("ids"))
        .join(members, "item")
        .groupBy("ids", "baskets")
    )
    return grouped.agg(sort_array(collect_list("member")).alias("members")).select(
        "members", "baskets"
    )
