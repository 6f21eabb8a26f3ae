"""Sets of months encoded as bitmaps, with one bigint per five-year page.

Unlike a list of months, a bitmap is a fixed-width aggregate: it works in code-generated hash
aggregation, is order-independent, and has the same size regardless of a series' row count.
"""

from __future__ import annotations

MONTHS_PER_PAGE = 60
FULL_PAGE_MASK = 2**MONTHS_PER_PAGE - 1


def page_index(position: str) -> str:
    return f"int({position} div {MONTHS_PER_PAGE})"


def bit_mask(position: str) -> str:
    return f"(1L << {position} % {MONTHS_PER_PAGE})"


def bit_or_where(bits: str, condition: str = "true") -> str:
    """Aggregate ``bits`` with bitwise OR over the rows matching ``condition``."""
    return f"bit_or(IF({condition}, {bits}, 0L))"


def bit_or_where_max(bits: str, column: str, value: str) -> str:
    """Build a bitmap of the months in which ``value`` is the maximum non-null value of ``column``."""
    equal, greater = (
        bit_or_where(bits, f"{column} {operator} '{value}'") for operator in ("=", ">")
    )
    return f"({equal} & ~{greater})"


def highest_set_bit(bits: str, page: int | str) -> str:
    """Return the position of the highest set bit, including the page offset; null if no bit is set."""
    return f"({page} * {MONTHS_PER_PAGE} + length(bin(nullif({bits}, 0))) - 1)"


def lowest_set_bit(bits: str, page: int | str) -> str:
    return highest_set_bit(f"({bits}) & -({bits})", page)


def mask_below(position: str, page: int | str) -> str:
    """Return a mask of the page's bits below ``position``; 0 if ``position`` is null."""
    return f"((1L << least(greatest({position} - {page} * {MONTHS_PER_PAGE}, 0), {MONTHS_PER_PAGE})) - 1)"
