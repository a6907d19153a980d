"""Column expressions for timestamps, numbers, JSON, URLs and plugin lists.

Like Spark's built-in functions, they accept columns or column names. They are independent of the session time zone
and never raise on malformed data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value
