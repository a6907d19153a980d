"""Order-dependent operators that stay parallel under key skew.

A window partitioned by key sends all rows for that key to one task. These operators split each key's rows into
*chunks*, contiguous ranges of the sort order such as hours. Most of the work happens within a chunk, and
only one or two rows per chunk pass through a window over the whole key.

``chunk`` must always be monotonically non-decreasing in the ordering column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    spark_partition_id,
    stack,
    struct,
    when,
)

from logweir.operators.columns import union_all
from logweir.scratch import materialize


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    chunk: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of ``columns`` from the preceding row with the same key, or null for the first row.

    ``order_col`` must be non-null and unique within a key.
    """
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(order_col)
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    previous = lag(struct(*columns))
    flagged = materialize(
        df.withColumn("chunk", chunk).withColumns(
            {
                "previous": previous.over(chunk_window),
                "opens_chunk": lag(order_col).over(chunk_window).isNull(),
                "closes_chunk": lead(order_col).over(chunk_window).isNull(),
            }
        )
    )
    boundary_rows = flagged.filter("opens_chunk OR closes_chunk").withColumn(
        "previous", previous.over(key_window)
    )
    resolved = flagged.filter("NOT opens_chunk").unionByName(
        boundary_rows.filter("opens_chunk")
    )
    return resolved.select(*df.columns, "previous")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order_col: str,
    chunk: Column,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the latest strictly earlier row of ``right`` with the same key, or null if none exists.

    In ``right``, ``order_col`` must be unique within a key and ``value_col`` must be non-null. An extra row is
    prepended to each chunk to forward-fill the last value from preceding chunks.
    """
    combined = union_all(
        [left.withColumn("asks", lit(True)), right.select(key, order_col, value_col)]
    )
    chunked = materialize(combined.withColumn("chunk", chunk))
    last_per_chunk = chunked.groupBy(key, "chunk").agg(
        max_by(value_col, when(isnull("asks"), col(order_col))).alias(value_col)
    )
    last_value = last(value_col, ignorenulls=True)
    preceding_chunks = (
        Window.partitionBy(key)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_window = Window.partitionBy(key, "chunk").orderBy(
        asc_nulls_first(order_col), asc_nulls_last("asks")
    )
    return (
        union_all(
            [
                chunked,
                last_per_chunk.withColumn(value_col, last_value.over(preceding_chunks)),
            ]
        )
        .withColumn(
            value_col,
            last_value.over(chunk_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter("asks")
        .select(*left.columns, value_col)
    )


def interval_steps(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Expand each interval into two (``instant``, ``step``) rows: +1 at ``start`` and -1 at ``end``.

    The running total of ``step`` is the number of open intervals.
    """
    return df.select(
        "*", stack(lit(2), start, lit(1), end, lit(-1)).alias("instant", "step")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, chunk: Column, value_col: str
) -> DataFrame:
    """Add ``running_total``: the cumulative sum of ``value_col`` per key, including the current row.

    ``order_col`` must be non-null and unique within a key. An offset row is prepended to each chunk to carry
    forward the total of the preceding chunks.
    """
    chunked = materialize(df.withColumn("chunk", chunk))
    chunk_totals = chunked.groupBy(*keys, "chunk").agg(F.sum(value_col).alias("total"))
    offset = F.sum("total").over(Window.partitionBy(*keys).orderBy("chunk")) - col(
        "total"
    )
    offset_rows = chunk_totals.select(*keys, "chunk", offset.alias(value_col))
    chunk_window = Window.partitionBy(*keys, "chunk").orderBy(
        asc_nulls_first(order_col)
    )
    return (
        union_all([chunked, offset_rows])
        .withColumn(
            "running_total",
            F.sum(value_col).over(
                chunk_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter(isnotnull(order_col))
        .drop("chunk")
    )


def _merge_adjacent_runs(partial_runs: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge adjacent runs with the same ``run`` value, unless the earlier one is already closed by a ``next_start``."""
    window = Window.partitionBy(*partition_cols).orderBy("run_start")
    continues_run = (
        equal_null("run", lag("run").over(window))
        & lag("next_start").over(window).isNull()
    )
    return (
        partial_runs.withColumn("breaks", ~continues_run)
        .withColumn("run_number", count_if("breaks").over(window))
        .groupBy(*partition_cols, "run_number", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.sum("run_length").alias("run_length"),
            F.max("next_start").alias("next_start"),
        )
        .withColumn(
            "next_start", coalesce("next_start", lead("run_start").over(window))
        )
    )


def run_length_encode(
    df: DataFrame,
    key: str,
    order_col: str,
    chunk: Column,
    columns: Sequence[str],
    weight: Column | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``columns`` (null-safe) into one row per run.

    Each run has its first ``order_col`` value (``run_start``), its row count (``run_length``) and the start of the
    next run (``next_start``). ``order_col`` must be unique within a key. Only runs at a chunk boundary can merge across
    chunks, so only those pass through the window over the whole key. If given, each row counts as ``weight`` rows.
    """
    initial_runs = df.select(
        key,
        chunk.alias("chunk"),
        struct(*columns).alias("run"),
        col(order_col).alias("run_start"),
        (lit(1) if weight is None else weight).alias("run_length"),
        lit(None).cast(df.schema[order_col].dataType).alias("next_start"),
    )
    chunk_runs = materialize(_merge_adjacent_runs(initial_runs, key, "chunk"))
    is_boundary = (col("run_number") == 1) | isnull("next_start")
    runs = union_all(
        [
            chunk_runs.filter(~is_boundary),
            _merge_adjacent_runs(chunk_runs.filter(is_boundary), key),
        ]
    )
    return runs.select(key, "run_start", "next_start", "run.*", "run_length")


def with_range_chunks(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``range_chunk``: the ID of an evenly sized range partition, for orderings with no natural chunks."""
    return materialize(
        df.repartitionByRange(order_col).withColumn("range_chunk", spark_partition_id())
    )


def sum_by_state(
    facts: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    chunk: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum the facts' ``value_cols`` by key and the ``state`` in effect at the time, fusing an as-of join with the sum.

    ``changes`` has one row per key and time, with a ``state`` struct effective from that time. Facts before
    a key's first change get a null state. Facts and changes are unioned and sorted rather than joined, so the cost
    per key depends on the sum of their row counts, not the product.
    """
    sum_exprs = [F.sum(name).alias(name) for name in value_cols]
    state_versions = changes.select(
        key, time_col, struct(col(time_col).alias("since"), "state").alias("stamp")
    )
    partial_sums = (
        union_all([facts.withColumn("is_fact", lit(True)), state_versions])
        .withColumn("chunk", chunk)
        .withColumn(
            "stamp",
            F.max("stamp").over(Window.partitionBy(key, "chunk").orderBy(time_col)),
        )
        .groupBy(key, "chunk", "stamp.state")
        .agg(
            F.max("stamp.since").alias("since"),
            bool_or("is_fact").alias("has_facts"),
            *sum_exprs,
        )
    )
    preceding_chunks = (
        Window.partitionBy(key)
        .orderBy("chunk")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    resolved = partial_sums.withColumn(
        "state", coalesce("state", max_by("state", "since").over(preceding_chunks))
    )
    return resolved.filter("has_facts").groupBy(key, "state").agg(*sum_exprs)
