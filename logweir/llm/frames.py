"""DataFrame helpers for running vectorised Arrow UDFs over documents and joining the results back."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    length,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logweir.llm.arrays import lengths_to_offsets, run_start_mask, run_offsets

Columns = Sequence[pa.Array | np.ndarray | list]

# Bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

# Shuffled results carry this composite join key instead of the full document.
DOCUMENT_KEY = ("doc", "text_hash")


def select_with_document_key() -> dict[str, Column]:
    """Return the ``DOCUMENT_KEY`` expressions by name. Sorting by them orders by ``doc_id``, nulls last."""
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        "text_hash": xxhash64(text()),
    }


def text() -> Column:
    """Return the ``text`` column cast to string, in case it contains only untyped nulls."""
    return col("text").cast("string")


def keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the document key, ``text`` and the given columns."""
    return docs.select(
        *(key.alias(name) for name, key in select_with_document_key().items()),
        text().alias("text"),
        *columns,
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name."""
    return f"_{uuid.uuid4().hex}"


def left_join_by_key(
    docs: DataFrame, lookup: DataFrame, join_key: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left join the non-key columns of ``lookup`` onto ``docs``. ``lookup`` must have at most one row per key.

    ``join_key`` maps each key column of ``lookup`` to an expression on ``docs``. A shuffle hash join avoids sorting
    the document text.
    """
    join_key = join_key or select_with_document_key()
    aliases = {name: temp_column_name() for name in lookup.columns}
    joined = docs.withColumns(
        {aliases[name]: column for name, column in join_key.items()}
    ).join(
        lookup.toDF(*aliases.values()).hint("shuffle_hash"),
        [aliases[name] for name in join_key],
        "left",
    )
    return joined.withColumns(
        {name: col(aliases[name]) for name in aliases if name not in join_key}
    ).drop(*aliases.values())


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, keeping its output rows and ``text`` but returning exactly the columns of ``docs``.

    Other columns keep their original values, even if the transform overwrites them. The exception is ``n_chars``,
    which, if present, is recomputed when the text's byte length changes.
    """
    snapshot_col = temp_column_name()
    snapshot = struct("*").withField("text", octet_length(text()))
    result = transform(docs.withColumn(snapshot_col, snapshot))
    original = col(snapshot_col)
    columns = {name: original[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        new_length = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(
            octet_length("text") != original["text"], new_length
        ).otherwise(original["n_chars"])
    return result.select(*(column.alias(name) for name, column in columns.items()))


def add_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``func`` to slices of ``inputs``.

    Only the inputs are serialised to Python. The first, a text or list column, determines the slice boundaries.
    """
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(*chunk), arrow_schema)
            for chunk in _iter_slices(columns, SLICE_BYTES)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    aliases = {name: temp_column_name() for name in spark_schema.names}
    # The generator blocks predicate pushdown, which could otherwise make Spark evaluate the UDF twice.
    results = inline(array(arrow_udf(process_batch, spark_schema)(*inputs))).alias(
        *aliases.values()
    )
    renamed = df.select("*", results).withColumns(
        {name: col(alias) for name, alias in aliases.items()}
    )
    return renamed.drop(*aliases.values())


def map_slices(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. The first column determines the slice boundaries."""
    return map_partitions(
        df,
        lambda batches: (
            func(*chunk)
            for batch in batches
            for chunk in _iter_slices(batch.columns, slice_bytes)
        ),
        schema,
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(chunk, arrow_schema) for chunk in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    spark_schema, arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(key).applyInArrow(process_group, spark_schema)


def _prepare_arrow_udf(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _ship_package_to_workers(spark)
    spark_schema = StructType.fromDDL(schema)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower() == "true"
    )
    return spark_schema, to_arrow_schema(
        spark_schema, prefers_large_types=use_large_types
    )


def _ship_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, install it or use ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    first = columns[0]
    row_bytes = (
        pc.multiply(first.value_lengths(), 8)
        if pa.types.is_list(first.type)
        else pc.binary_length(first)
    )
    byte_offsets = lengths_to_offsets(row_bytes.fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(
        run_offsets(run_start_mask(byte_offsets // slice_bytes))
    ):
        yield [column[start:end] for column in columns]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type, from_pandas=True)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
