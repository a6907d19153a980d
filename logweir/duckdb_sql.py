"""DuckDB reference queries for validating the Spark jobs against a second engine.

Each ``sql`` directory contains one ``SELECT`` per file, which references the feeds by table name. A
``-- uses: a, b`` line declares dependencies on other files, which the statement reads as tables. Timestamps are
timezone-naive UTC, and the statements assume the default offset of -07:00.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(name: str, *extra_roots: Path) -> str:
    """Load query ``name`` with its dependencies inlined as CTEs, searching this package and ``extra_roots``."""
    sql_files = {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
