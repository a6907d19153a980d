"""Skew-tolerant share-of-total, ranking, replication and sorting for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    equal_null,
    explode,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from logweir.scratch import materialize

_COPIES_PER_BLOCK = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that null keys match as they do in ``groupBy``."""
    right_keys = {key: f"other_{key}" for key in keys}
    join_conditions = [
        equal_null(key, right_key) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def _join_group_share(
    df: DataFrame,
    full_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    total_of: str,
) -> DataFrame:
    """Add ``share`` by joining group totals. Adaptive execution can split a skewed key in a join, but not a window."""
    totals = full_df.groupBy(*keys).agg(F.sum(total_of).alias("group_total"))
    share = col(value_col) / col("group_total")
    return null_safe_join(df, totals, keys).select(*df.columns, share.alias("share"))


def with_share(
    df: DataFrame, keys: Sequence[str], value_col: str, total_of: str | None = None
) -> DataFrame:
    """Add ``share``: ``value_col`` divided by the group total of that column, or of ``total_of`` if given.

    Group totals must be positive. Null keys form their own group.
    """
    df = materialize(df)
    return _join_group_share(df, df, keys, value_col, total_of or value_col)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], item_col: str, value_col: str, places: int
) -> DataFrame:
    """Return the top ``places`` items per group by ``value_col``, with their 1-based rank (``place``) and ``share``.

    Ties are broken by ascending ``item_col``. Null items are not ranked but count towards the total. Spark applies
    the rank limit in each task before the shuffle, so even a large group shuffles only each partition's top rows.
    """
    df = materialize(df)
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(value_col), item_col)
    )
    top_rows = (
        df.filter(isnotnull(item_col))
        .withColumn("place", rank)
        .filter(col("place") <= places)
    )
    return _join_group_share(top_rows, df, keys, value_col, value_col)


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Counts must be positive, and large ones are spread across tasks."""
    block_starts = sequence(lit(0), col(count_col) - 1, lit(_COPIES_PER_BLOCK))
    block_size = least(lit(_COPIES_PER_BLOCK), col(count_col) - col("block_start"))
    return (
        df.withColumn("block_start", explode(block_starts))
        .hint("rebalance")
        .withColumn("copy_number", explode(sequence(lit(1), block_size)))
        .drop("block_start", "copy_number")
    )


def sort_with_salt(df: DataFrame, *order_cols: str) -> DataFrame:
    """Sort globally, salting the sort key so that many equal rows can be spread across tasks.

    The salt is the input partition ID. ``df`` must come from files or a checkpoint so that it is stable on task retry.
    """
    return (
        df.withColumn("input_block", spark_partition_id())
        .orderBy(*order_cols, "input_block")
        .drop("input_block")
    )
