"""Column expression helpers, and utilities for adding columns without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8


def whole_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(array(value), func)[0]


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names`` (case-insensitive)."""
    excluded = {name.lower() for name in names}
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_with_passthrough(
    docs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    added: Sequence[str] = (),
) -> DataFrame:
    """Apply a transform that reads ``doc_id`` and ``text``, and return the columns of ``docs`` plus ``added``.

    Other columns pass through under temporary aliases to avoid collisions with the transform's own columns.
    """
    docs = docs.select(*columns_except(docs, added))
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        transform(docs.toDF(*aliases))
        .select(*aliases, *added)
        .toDF(*docs.columns, *added)
    )
