"""Remove boilerplate lines that appear across many sites, such as licence notices and cookie banners.

Boilerplate is identified by distinct site count rather than document count. Duplicating one text across many sites
does not make its lines boilerplate. Everything here runs in the JVM.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from logweir.llm.frames import (
    DOCUMENT_KEY,
    left_join_by_key,
    keyed,
    text,
    temp_column_name,
)
from logweir.scratch import Materializer, materialize_as_table, working_tables

# Fall back to an exact count when a sketch estimate is within this many standard errors of the threshold.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 4,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites, and add ``n_lines`` and ``n_removed_lines``.

    A boilerplate line must also occur in at least ``min_sites`` distinct texts, so duplicate texts count once however
    many sites host them. Texts are duplicates if they have the same non-blank lines in the same order.

    Lines are split on ``\\n`` and compared by a 64-bit hash after trimming whitespace. Every occurrence of a
    boilerplate line is removed; other lines, including blank ones, are kept in order. Rows with a null ``site`` are
    cleaned too, but neither they nor duplicate rows increase a line's counts. A null text stays null and has no lines.
    A text whose lines are all removed becomes empty. Each line's HyperLogLog sketch has ``2**sketch_bits`` registers.
    """
    removed_col = temp_column_name()
    lines_col = temp_column_name()
    with working_tables(docs.sparkSession) as materialize:
        occurrences = materialize(
            _hash_lines(docs, col(site) if isinstance(site, str) else site)
        )
        cross_site_lines = materialize(
            find_boilerplate_lines(occurrences, min_sites, sketch_bits, materialize)
        )
        candidates = occurrences.filter(col("site").isNotNull()).join(
            cross_site_lines, "line", "left_semi"
        )
        candidates_by_text = candidates.select("line", col("content").alias("site"))
        boilerplate_lines = materialize(
            find_boilerplate_lines(
                candidates_by_text, min_sites, sketch_bits, materialize
            )
        )
        matches = occurrences.join(boilerplate_lines, "line", "left_semi")
        removals = materialize_as_table(
            matches.groupBy(*DOCUMENT_KEY).agg(collect_set("number").alias(removed_col))
        )

    split_docs = left_join_by_key(docs, removals).withColumn(
        lines_col, split(text(), "\n")
    )
    retained_indices = array_except(
        sequence(lit(0), array_size(lines_col) - 1), removed_col
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get(lines_col, index)), "\n"
    )
    output_columns = {
        "text": coalesce(cleaned_text, text()),
        "n_lines": zeroifnull(array_size(lines_col)).cast("long"),
        "n_removed_lines": zeroifnull(array_size(removed_col)).cast("long"),
    }
    return split_docs.withColumns(output_columns).drop(removed_col, lines_col)


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int, materialize: Materializer
) -> DataFrame:
    """Return each ``line`` in ``occurrences`` that has at least ``min_sites`` distinct ``site`` values.

    Per-line HyperLogLog sketches are built in each task and merged, so a line on every page costs one sketch per task.
    Exact distinct counts are computed only for lines whose estimate is too close to the threshold to be reliable.
    """
    margin = max(1.0, _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    sketches = occurrences.groupBy("line").agg(
        hll_sketch_agg("site", sketch_bits).alias("sketch")
    )
    estimates = sketches.select("line", hll_sketch_estimate("sketch").alias("sites"))
    candidates = materialize(estimates.filter(col("sites") >= min_sites - margin))
    above_margin = col("sites") > min_sites + margin

    borderline = occurrences.join(candidates.filter(~above_margin), "line", "left_semi")
    exact_counts = borderline.groupBy("line").agg(count_distinct("site").alias("sites"))
    return (
        candidates.filter(above_margin)
        .union(exact_counts.filter(col("sites") >= min_sites))
        .select("line")
    )


def _hash_lines(docs: DataFrame, site: Column) -> DataFrame:
    def hash_line(line: Column) -> Column:
        return xxhash64(btrim(line, lit(string.whitespace)))

    keyed_docs = keyed(docs, when(site.isNotNull(), xxhash64(site)).alias("site"))
    hashed = keyed_docs.withColumn("lines", transform(split("text", "\n"), hash_line))
    blank_hash = hash_line(lit(""))
    texts = hashed.withColumn("content", xxhash64(array_remove("lines", blank_hash)))
    lines = texts.select(
        *DOCUMENT_KEY,
        "site",
        "content",
        posexplode_outer("lines").alias("number", "line"),
    )
    return lines.filter(col("line") != blank_hash)
