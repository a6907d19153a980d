"""Remove spans from texts. Spans are sorted, disjoint, half-open ranges of UTF-8 byte offsets."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, size, when

from logweir.llm.arrays import flatten_lists
from logweir.llm.frames import Columns, add_columns, text, temp_column_name
from logweir.llm.words import texts_as_bytes

SPANS_TYPE = "array<struct<start:long,end:long>>"


def with_remaining_bytes(docs: DataFrame, spans_col: str, output_col: str) -> DataFrame:
    """Add a binary ``output_col`` holding exactly the bytes outside ``spans_col``. Null text yields empty bytes."""
    result = _with_spans_removed(
        docs, spans_col, output_col, "binary", lambda segment: segment
    )
    return result.withColumn(output_col, coalesce(output_col, lit(b"")))


def remove_spans(docs: DataFrame, spans_col: str) -> DataFrame:
    """Remove the spans in ``spans_col`` from ``text``, including partially covered characters. Nulls are preserved."""
    return _with_spans_removed(
        docs,
        spans_col,
        "text",
        "string",
        lambda segment: segment.decode(errors="ignore").encode(),
    )


def _with_spans_removed(
    docs: DataFrame,
    spans_col: str,
    output_col: str,
    output_type: str,
    clean_segment: Callable[[bytes], bytes],
) -> DataFrame:
    def extract_remaining_bytes(texts: pa.Array, span_lists: pa.Array) -> Columns:
        flat_spans, offsets = flatten_lists(span_lists)
        starts, ends = (field.to_numpy().tolist() for field in flat_spans.flatten())
        remaining = []
        for data, (first, last) in zip(
            texts_as_bytes(texts), pairwise(offsets.tolist())
        ):
            gaps = zip([0, *ends[first:last]], [*starts[first:last], len(data)])
            remaining.append(
                b"".join(clean_segment(data[start:end]) for start, end in gaps)
                if last > first
                else None
            )
        return [remaining]

    temp_col = temp_column_name()
    # Most texts have no spans, so keep those in the JVM instead of sending them to Python.
    result = add_columns(
        docs,
        extract_remaining_bytes,
        f"{temp_col} binary",
        when(size(spans_col) > 0, text()),
        spans_col,
    )
    return result.withColumn(
        output_col, coalesce(col(temp_col).cast(output_type), text().cast(output_type))
    ).drop(temp_col)
