"""Numeric helpers that prevent floating-point error from affecting decisions.

Money is summed and tested for zero as a decimal, and only then divided as a double. Scores are
compared to six decimal places.
"""

from __future__ import annotations

from fractions import Fraction

from peerlift.functions.literals import literal

MONEY_TYPE = "decimal(38,6)"
ZERO_MONEY = f"CAST(0 AS {MONEY_TYPE})"
EPSILON = 1e-6

_DECIMAL_PATTERN = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles. The result is null for a zero denominator, and never negative zero."""
    return f"(try_divide(double({numerator}), double({denominator})) + 0D)"


def percent(part: str, total: str) -> str:
    return safe_divide(f"100 * ({part})", total)


def snap_to_zero(expr: str, below: float = EPSILON) -> str:
    """Replace near-zero values with exactly 0 to remove cancellation error. Nulls are preserved."""
    return f"IF(abs({expr}) < {below}, 0D, {expr})"


def positive_part(expr: str) -> str:
    """Return the value if it is at least ``EPSILON``; 0 for smaller values and null."""
    return f"IF({expr} >= {EPSILON}, {expr}, 0D)"


def round_score(score: str) -> str:
    return f"round({score}, 6)"


def descending_sort_key(score: str) -> str:
    """Negate the rounded score so that an ascending sort puts the highest score first."""
    return f"-{round_score(score)}"


def stable_sum(expr: str) -> str:
    """Sum doubles as decimals so the result does not depend on row order or partitioning."""
    return f"double(sum(CAST({expr} AS decimal(38,15))))"


def compare_share(part: str, total: str, operator: str, share: float) -> str:
    """Compare ``part / total`` with ``share`` by cross-multiplying. ``total`` must be positive."""
    fraction = Fraction(str(share))
    return f"{part} * {fraction.denominator} {operator} {total} * {fraction.numerator}"


def parse_number(expr: str) -> str:
    """Parse an exported number as a double; null for invalid values such as ``n/a``, ``NaN`` or ``$12.50``."""
    return f"IF(string({expr}) RLIKE {literal(_DECIMAL_PATTERN)}, try_cast({expr} AS double), NULL)"
