"""Column and schema alignment helpers for combining feeds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructField


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def align_to_schema(
    source_cols: Mapping[str, str], fields: Iterable[StructField]
) -> list[Column]:
    """Return one column per field: the column mapped in ``source_cols``, or a typed null if it is unmapped."""
    return [
        (
            col(source_cols[field.name])
            if field.name in source_cols
            else lit(None).cast(field.dataType)
        ).alias(field.name)
        for field in fields
    ]


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row when selected.

    Predicate pushdown inlines a projected expression into the filter once per reference. Wrapping it in a
    generator prevents this, because Spark does not push a filter below a generator whose output it references.
    """
    return explode(array(column))
