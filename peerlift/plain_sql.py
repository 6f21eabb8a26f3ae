"""Load the single-node DuckDB reference queries from the ``sql`` directories next to the Spark queries.

They share no code with the Spark jobs, and the tests compare the results of the two. Each file is
named after the table it computes and may select from other files by name.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load(*directories: Path) -> dict[str, str]:
    """Load all SQL statements under ``directories`` (this package by default), keyed by file stem."""
    roots = directories or [Path(__file__).parent]
    return {
        file.stem: file.read_text(encoding="utf-8")
        for root in roots
        for file in root.rglob("*.sql")
    }


def resolve_build_order(name: str, statements: Mapping[str, str]) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    dependencies = [
        table
        for table in dict.fromkeys(_TABLE_REF_PATTERN.findall(statements[name]))
        if table in statements
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    table
                    for dependency in dependencies
                    for table in resolve_build_order(dependency, statements)
                ),
                name,
            ]
        )
    )


def build_standalone_query(name: str, statements: Mapping[str, str]) -> str:
    """Build a single query that computes ``name`` from the source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{statements[table]})"
        for table in resolve_build_order(name, statements)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
