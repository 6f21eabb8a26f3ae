"""DataFrame helpers that take expressions as Spark SQL strings.

A run has several hundred expressions. Sending each to the JVM as one string, instead of one operator at a
time, keeps the business rules readable and saves seconds when building the query plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

ColumnExprs = Mapping[str, str]


def derive_columns(
    df: DataFrame, columns: ColumnExprs | None = None, /, **exprs: str
) -> DataFrame:
    """Add or replace columns. An expression may reference the new columns listed before it."""
    return df.withColumns(
        {name: expr(sql) for name, sql in {**(columns or {}), **exprs}.items()}
    )


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    columns: ColumnExprs | None = None,
    /,
    **exprs: str,
) -> DataFrame:
    """Group by ``keys`` and compute the given aggregates."""
    aggregates = [
        expr(f"{sql} AS {name}") for name, sql in {**(columns or {}), **exprs}.items()
    ]
    return df.groupBy(*map(expr, keys)).agg(*aggregates)


def collect_aggregates(
    df: DataFrame, columns: ColumnExprs | None = None, /, **exprs: str
) -> Row:
    """Eagerly compute global aggregates and return the single result row."""
    return aggregate(df, [], columns, **exprs).collect()[0]


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys``, letting Spark choose the partition count if ``num_partitions`` is not set."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match each other."""
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = " AND ".join(
        f"{left_key} <=> {right_key}" for left_key, right_key in right_keys.items()
    )
    return df.join(lookup.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )
