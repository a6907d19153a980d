"""Exact percentiles for groups of any size, without a full sort of each group.

The first pass builds a histogram per group to find the bins that contain the target ranks. The second pass
sorts only the distinct values in those bins. Bin boundaries are perfect squares, so both the number of bins
and the number of distinct values per bin are on the order of the square root of the value range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    floor,
    octet_length,
    signum,
    sqrt,
    struct,
    to_json,
    when,
)

from logweir.operators.groups import null_safe_join
from logweir.scratch import materialize_as_table

# Broadcast the target bins only if their JSON-serialized size is within this limit.
BROADCAST_BYTES = 32 * 2**20


def _reaches(rank: Column, percent: int) -> Column:
    return rank * 100 >= col("row_count") * percent


def _value_counts_in_bins(
    wanted: DataFrame, binned: DataFrame, bin_keys: Sequence[str], value: str
) -> DataFrame:
    """Return the distinct values in the ``wanted`` bins, with their ``count`` and their bin's columns.

    If ``wanted`` is small, broadcast it to filter rows before the shuffle. Otherwise, pre-aggregate before the join.
    """
    values = binned.select(*bin_keys, value)
    (size_bytes,) = wanted.select(F.sum(octet_length(to_json(struct("*"))))).first()
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return (
            null_safe_join(values, broadcast(wanted), bin_keys)
            .groupBy(*wanted.columns, value)
            .count()
        )
    return null_safe_join(values.groupBy(*bin_keys, value).count(), wanted, bin_keys)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    flags: Sequence[str] = (),
) -> DataFrame:
    """Compute nearest-rank percentiles, ``row_count``, the maximum (``greatest``) and counts of ``flags`` per key.

    ``percentiles`` maps output names to integer percentages, and ``flags`` are boolean columns. ``value`` must be a
    non-null integer column. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    binned = df.withColumn(
        "bin", floor(signum(value) * sqrt(F.abs(col(value).cast("double"))))
    )
    histogram = binned.groupBy(*keys, "bin").agg(
        count("*").alias("size"),
        F.max(value).alias("greatest"),
        *(count_if(flag).alias(flag) for flag in flags),
    )
    key_window = Window.partitionBy(*keys)
    cumulative_bins = histogram.withColumns(
        {
            "below": F.sum("size").over(key_window.orderBy("bin")) - col("size"),
            "row_count": F.sum("size").over(key_window),
            "greatest": F.max("greatest").over(key_window),
            **{flag: F.sum(flag).over(key_window) for flag in flags},
        }
    )
    offset = col("below")
    contains_rank = [
        _reaches(offset + col("size"), percent) & ~_reaches(offset, percent)
        for percent in percentiles.values()
    ]
    target_bins = materialize_as_table(
        cumulative_bins.filter(reduce(or_, contains_rank))
    )

    percentile_exprs = [
        F.min(when(_reaches(col("position"), percent), col(value))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        _value_counts_in_bins(target_bins, binned, [*keys, "bin"], value)
        .withColumn(
            "position",
            offset
            + F.sum("count").over(Window.partitionBy(*keys, "bin").orderBy(value)),
        )
        .groupBy(*keys, "row_count")
        .agg(
            *percentile_exprs,
            *(F.max(name).alias(name) for name in ("greatest", *flags)),
        )
    )
