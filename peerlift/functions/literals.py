"""Render Python values as Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

LiteralValue = str | int | float | date | None


def literal(value: LiteralValue) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return repr(value)


def literals(values: Iterable[LiteralValue]) -> str:
    return ", ".join(map(literal, values))


def is_in(expr: str, values: Iterable[LiteralValue]) -> str:
    """Build an IN predicate; false if ``values`` is empty."""
    values_sql = literals(values)
    return f"({expr} IN ({values_sql}))" if values_sql else "false"


def map_values(
    expr: str, mapping: Mapping[LiteralValue, LiteralValue], otherwise: str = "NULL"
) -> str:
    """Look up ``expr`` in a small static mapping."""
    return case_when(
        expr, {key: literal(value) for key, value in mapping.items()}, otherwise
    )


def case_when(
    expr: str, cases: Mapping[LiteralValue, str], otherwise: str = "NULL"
) -> str:
    """Build a CASE expression that branches on the value of ``expr``."""
    branches = " ".join(f"WHEN {literal(key)} THEN {sql}" for key, sql in cases.items())
    return f"CASE {expr} {branches} ELSE {otherwise} END"
