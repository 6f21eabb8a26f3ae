"""Calendar month helpers. Range filters use date literals to allow predicate pushdown."""

from __future__ import annotations

from datetime import date

from peerlift.columns import MONTH
from peerlift.functions.literals import literal


def add_months(month: date, count: int) -> date:
    """Return the first day of the month ``count`` months after ``month``."""
    year, index = divmod(month.year * 12 + month.month - 1 + count, 12)
    return date(year, index + 1, 1)


def months_between(start: date, end: date) -> int:
    return (end.year - start.year) * 12 + end.month - start.month


def in_month_range(anchor: date, start: int, end: int) -> str:
    """Build a predicate for months ``anchor + start`` through ``anchor + end``, inclusive."""
    return f"({MONTH} >= {literal(add_months(anchor, start))} AND {MONTH} <= {literal(add_months(anchor, end))})"


def in_trailing_year(anchor: date) -> str:
    """Build a predicate for the twelve months ending with ``anchor``."""
    return in_month_range(anchor, -11, 0)


def month_index(month: str) -> str:
    """Convert a month to a sequential integer index."""
    return f"(year({month}) * 12 + month({month}))"


def month_from_index(index: str) -> str:
    """Convert a ``month_index`` back to the first day of its month."""
    return f"add_months(DATE'0001-01-01', {index} - 13)"


def months_before(anchor: date, month: str = MONTH) -> str:
    """Count months back from ``anchor``: 0 for the anchor month, 1 for the previous month, and so on."""
    return f"({anchor.year * 12 + anchor.month} - {month_index(month)})"
