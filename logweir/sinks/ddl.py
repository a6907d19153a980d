"""Quoting of values in DDL statements."""

from __future__ import annotations


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Also escapes ``${name}``, which Spark substitutes even inside quotes."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
