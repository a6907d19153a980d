"""Parse numeric strings as integers, truncating toward zero.

The decimal point is shifted using string operations. Casting through a double would lose precision
on large counts, and casting through a decimal would round 0.999... up to 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    lower,
    ltrim,
    replace,
    rpad,
    substr,
    substring_index,
    when,
)

from logweir.functions import ColumnOrName, as_column

_PLAIN_NUMBER = r"\A[+-]?\d+(?:\.\d*)?\z"
_NUMBER = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
# Appending this many zeros overflows a 64-bit integer, so padding for larger exponents can be capped.
_ZEROS_TO_OVERFLOW = 20


def is_number(text: ColumnOrName) -> Column:
    """Return whether a string is a decimal number, with optional sign, fraction and exponent."""
    return as_column(text).rlike(_NUMBER)


def _parse_digits_and_point(text: Column) -> tuple[Column, Column]:
    """Return a number's digits and the position of its decimal point after applying the exponent.

    Regular expressions would be shorter, but they make the generated code for a row's casts too large to JIT-compile.
    """
    signed_mantissa = substring_index(lower(text), "e", 1)
    mantissa = ltrim(signed_mantissa, lit("+-"))
    exponent = substr(text, length(signed_mantissa) + 2).try_cast("double")
    point_position = length(substring_index(mantissa, ".", 1)) + coalesce(
        exponent, lit(0)
    )
    clamped_position = greatest(
        lit(0), least(point_position, length(text) + _ZEROS_TO_OVERFLOW)
    )
    return replace(mantissa, lit(".")), clamped_position.cast("int")


def truncate_to_integer(text: ColumnOrName, data_type: str) -> Column:
    """Truncate a numeric string to ``int`` or ``bigint``; return null for non-numeric input or on overflow."""
    text = as_column(text)
    digits, point_position = _parse_digits_and_point(text)
    signed_zero = when(text.startswith("-"), "-0").otherwise("0")
    return (
        when(text.rlike(_PLAIN_NUMBER), substring_index(text, ".", 1))
        .when(is_number(text), concat(signed_zero, rpad(digits, point_position, "0")))
        .try_cast(data_type)
    )


def has_fraction(text: ColumnOrName) -> Column:
    """Return whether a number has a non-zero fractional part, which ``truncate_to_integer`` drops."""
    digits, point_position = _parse_digits_and_point(as_column(text))
    return substr(digits, point_position + 1).rlike("[1-9]")
