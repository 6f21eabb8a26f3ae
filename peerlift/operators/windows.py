"""Exact window functions that handle skewed groups too large for a single task.

A Spark window sends each group to a single task. That is the fastest plan while groups are small,
but fails when one territory or tier pool holds a third of the data. This module provides two
interchangeable implementations; ``choose_window_strategy`` and ``LargeGroups`` select one based on
measured group sizes.

``group_cols`` is a list of column names, with null treated as a distinct key value. ``order_by`` is
a list of ascending sort expressions ending in a unique key. Percentiles are specified as
``{name: (value, levels)}`` and returned as arrays, using linear interpolation and ignoring nulls.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from peerlift.columns import CLINIC_ID
from peerlift.functions.frames import (
    ColumnExprs,
    aggregate,
    derive_columns,
    join_null_safe,
    repartition_by_keys,
    collect_aggregates,
    union_all,
)
from peerlift.functions.literals import literals
from peerlift.session import broadcast_if_small, get_max_task_rows
from peerlift.sources.scratch import materialize, materialize_lookup

Percentiles = Mapping[str, tuple[str, Sequence[float]]]


def over(
    group_cols: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build an ``OVER`` clause. Use only for groups whose size has a known bound."""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(group_cols)} {order_clause} {frame})"


CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class NativeWindows:
    """Native Spark windows for groups that fit in one task. ``tasks`` is the partition count for ``colocate``."""

    tasks: int | None = None

    def colocate(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Repartition so that later windows on ``group_cols`` or finer groups share one shuffle."""
        return repartition_by_keys(df, group_cols, self.tasks)

    def row_number(
        self,
        df: DataFrame,
        name: str,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        condition: str | None = None,
    ) -> DataFrame:
        """Number each group's rows from 1. Rows that do not match ``condition`` are skipped and get null."""
        if condition is None:
            return derive_columns(
                df, {name: f"bigint(row_number() {over(group_cols, order_by)})"}
            )
        return derive_columns(
            df,
            {
                name: f"IF({condition}, count_if({condition}) {over(group_cols, order_by, CUMULATIVE_FRAME)}, NULL)"
            },
        )

    def running_sum(
        self,
        df: DataFrame,
        name: str,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        value: str,
    ) -> DataFrame:
        """Add the cumulative sum of ``value`` within each group, including the current row."""
        return derive_columns(
            df, {name: f"sum({value}) {over(group_cols, order_by, CUMULATIVE_FRAME)}"}
        )

    def cume_dist(
        self, df: DataFrame, group_cols: Sequence[str], values: ColumnExprs
    ) -> DataFrame:
        """For each expression, add the fraction of the group's rows at or below the current row's value."""
        return derive_columns(
            df,
            {
                name: f"cume_dist() {over(group_cols, [value])}"
                for name, value in values.items()
            },
        )

    def totals(
        self, df: DataFrame, group_cols: Sequence[str], aggregates: ColumnExprs
    ) -> DataFrame:
        """Add group-level aggregates to every row."""
        return derive_columns(
            df, {name: f"{sql} {over(group_cols)}" for name, sql in aggregates.items()}
        )

    def count_distinct(
        self, df: DataFrame, name: str, group_cols: Sequence[str], value: str
    ) -> DataFrame:
        """Add the group's count of distinct non-null values to every row."""
        return derive_columns(
            df, {name: f"bigint(size(collect_set({value}) {over(group_cols)}))"}
        )

    def percentile_table(
        self, df: DataFrame, group_cols: Sequence[str], specs: Percentiles
    ) -> DataFrame:
        """Return one row of percentiles per group. Groups with only null values may be omitted."""
        return aggregate(df, group_cols, self._percentiles(specs))

    def percentiles(
        self, df: DataFrame, group_cols: Sequence[str], specs: Percentiles
    ) -> DataFrame:
        """Add group-level percentiles to every row."""
        return self.totals(df, group_cols, self._percentiles(specs))

    @staticmethod
    def _percentiles(specs: Percentiles) -> ColumnExprs:
        return {
            name: f"percentile({value}, array({literals(levels)}))"
            for name, (value, levels) in specs.items()
        }


@dataclass(frozen=True)
class DistributedWindows:
    """An alternative to ``NativeWindows`` that distributes large groups across multiple tasks.

    Ordered functions range-partition the rows into ``slices`` partitions of similar size and add an
    offset from the preceding partitions. Group aggregates are joined back with a salt hashed from ``spread_by``.
    """

    slices: int
    spread_by: str = CLINIC_ID

    def colocate(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df

    def row_number(
        self,
        df: DataFrame,
        name: str,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        condition: str | None = None,
    ) -> DataFrame:
        if condition is None:
            return self.running_sum(df, name, group_cols, order_by, "1")
        df = materialize(df)
        return union_all(
            [
                self.row_number(df.filter(condition), name, group_cols, order_by),
                df.filter(f"({condition}) IS NOT TRUE"),
            ]
        )

    def running_sum(
        self,
        df: DataFrame,
        name: str,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        value: str,
    ) -> DataFrame:
        return (
            self._running_sum(df, group_cols, order_by, value)
            .withColumnRenamed("_through", name)
            .drop("_total")
        )

    def cume_dist(
        self, df: DataFrame, group_cols: Sequence[str], values: ColumnExprs
    ) -> DataFrame:
        df = self._salted(df)
        unpivoted = df.selectExpr(
            *group_cols,
            "_salt",
            f"posexplode(array({', '.join(values.values())})) AS (_which, _value)",
        )
        value_counts = aggregate(
            unpivoted,
            [*group_cols, "_which", "_value"],
            _rows="count(*)",
            _salts="collect_set(_salt)",
        )
        cumulative_counts = self._running_sum(
            value_counts, ["_which", *group_cols], ["_value"], "_rows"
        )
        for value_index, (name, value) in enumerate(values.items()):
            distribution = cumulative_counts.filter(
                f"_which = {value_index}"
            ).selectExpr(
                *group_cols,
                "_value",
                "explode(_salts) AS _salt",
                f"_through / _total AS {name}",
            )
            df = join_null_safe(
                derive_columns(df, _value=value),
                distribution,
                [*group_cols, "_value", "_salt"],
            )
        return df.drop("_value", "_salt")

    def totals(
        self, df: DataFrame, group_cols: Sequence[str], aggregates: ColumnExprs
    ) -> DataFrame:
        df = self._salted(df)
        group_totals = aggregate(
            df, group_cols, aggregates, _salts="collect_set(_salt)"
        )
        salted_totals = group_totals.selectExpr(
            *group_cols, *aggregates, "explode(_salts) AS _salt"
        )
        return join_null_safe(df, salted_totals, [*group_cols, "_salt"]).drop("_salt")

    def count_distinct(
        self, df: DataFrame, name: str, group_cols: Sequence[str], value: str
    ) -> DataFrame:
        return self.totals(df, group_cols, {name: f"count(DISTINCT {value})"})

    def percentile_table(
        self, df: DataFrame, group_cols: Sequence[str], specs: Percentiles
    ) -> DataFrame:
        values = ", ".join(f"double({value})" for value, _ in specs.values())
        unpivoted = df.selectExpr(
            *group_cols, f"posexplode(array({values})) AS (_which, _value)"
        )
        value_counts = aggregate(
            unpivoted.filter("_value IS NOT NULL"),
            [*group_cols, "_which", "_value"],
            _rows="count(*)",
        )
        cumulative_counts = self._running_sum(
            value_counts, ["_which", *group_cols], ["_value"], "_rows"
        )
        percentile_exprs = {
            name: f"array({', '.join(self._interpolate(value_index, level) for level in levels)})"
            for value_index, (name, (_, levels)) in enumerate(specs.items())
        }
        group_percentiles = aggregate(cumulative_counts, group_cols, percentile_exprs)
        return derive_columns(
            group_percentiles,
            {name: f"IF({name}[0] IS NULL, NULL, {name})" for name in specs},
        )

    def percentiles(
        self, df: DataFrame, group_cols: Sequence[str], specs: Percentiles
    ) -> DataFrame:
        df = materialize(df)
        return join_null_safe(
            df,
            materialize_lookup(self.percentile_table(df, group_cols, specs)),
            group_cols,
        )

    @staticmethod
    def _interpolate(value_index: int, level: float) -> str:
        """Build SQL that linearly interpolates between the sorted values around position ``level * (n - 1)``."""
        position = f"(double({level}) * (_total - 1))"
        lower, upper = (
            f"min(_value) FILTER (WHERE _which = {value_index} AND _through > {round_fn}({position}))"
            for round_fn in ("floor", "ceil")
        )
        weight = (
            f"max({position} - floor({position})) FILTER (WHERE _which = {value_index})"
        )
        return f"{lower} + {weight} * ({upper} - {lower})"

    def _salted(self, df: DataFrame) -> DataFrame:
        return materialize(
            derive_columns(
                df, _salt=f"int(pmod(xxhash64({self.spread_by}), {self.slices}))"
            )
        )

    def _running_sum(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Sequence[str],
        weight: str,
    ) -> DataFrame:
        """Add each group's inclusive cumulative sum of ``weight`` as ``_through`` and its total as ``_total``."""
        range_partitioned = df.repartitionByRange(
            self.slices, *map(expr, [*group_cols, *order_by])
        )
        # Range boundaries are sampled, so materialize the partition IDs to keep them stable downstream.
        with_partition_ids = materialize(
            derive_columns(range_partitioned, _slice="spark_partition_id()")
        )
        partition_keys = [*group_cols, "_slice"]

        offsets = derive_columns(
            aggregate(with_partition_ids, partition_keys, _weight=f"sum({weight})"),
            _earlier=f"sum(_weight) {over(group_cols, ['_slice'])} - _weight",
            _elsewhere=f"sum(_weight) {over(group_cols)} - _weight",
        )
        # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
        boundary_offsets = broadcast(offsets.filter("_elsewhere > 0").drop("_weight"))

        local_sums = derive_columns(
            with_partition_ids,
            _through=f"sum({weight}) {over(partition_keys, order_by, CUMULATIVE_FRAME)}",
            _total=f"sum({weight}) {over(partition_keys, order_by, UNBOUNDED_FRAME)}",
        )
        return derive_columns(
            join_null_safe(local_sums, boundary_offsets, partition_keys),
            _through="_through + coalesce(_earlier, 0)",
            _total="_total + coalesce(_elsewhere, 0)",
        ).drop("_slice", "_earlier", "_elsewhere")


WindowStrategy = NativeWindows | DistributedWindows
Step = Callable[[DataFrame, WindowStrategy], DataFrame]


def choose_window_strategy_by_size(
    spark: SparkSession,
    row_count: int,
    largest_group: int | None = None,
    spread_by: str = CLINIC_ID,
) -> WindowStrategy:
    """Choose a strategy from row counts. Without ``largest_group``, assume one group may hold every row."""
    max_task_rows = get_max_task_rows(spark)
    if (row_count if largest_group is None else largest_group) <= max_task_rows:
        return NativeWindows()
    return DistributedWindows(
        max(
            math.ceil(row_count / max_task_rows), spark.sparkContext.defaultParallelism
        ),
        spread_by,
    )


def choose_window_strategy(df: DataFrame, group_cols: Sequence[str]) -> WindowStrategy:
    """Measure the group sizes in ``df`` and choose a strategy. It is also valid for subsets and finer groups."""
    stats = collect_aggregates(
        aggregate(df, group_cols, size="count(*)"),
        rows="sum(size)",
        largest="max(size)",
    )
    return choose_window_strategy_by_size(
        df.sparkSession, stats.rows or 0, stats.largest or 0
    )


@dataclass(frozen=True)
class LargeGroups:
    """Skewed groups that exceed the per-task row limit. Only these incur the cost of distributed windows."""

    keys: DataFrame
    windows: WindowStrategy

    @classmethod
    def find(cls, df: DataFrame, group_cols: Sequence[str]) -> LargeGroups | None:
        spark = df.sparkSession
        large_groups = materialize(
            aggregate(df, group_cols, size="count(*)").filter(
                f"size > {get_max_task_rows(spark)}"
            )
        )
        stats = collect_aggregates(large_groups, groups="count(*)", rows="sum(size)")
        if not stats.groups:
            return None
        return cls(
            broadcast_if_small(large_groups.drop("size"), stats.groups),
            choose_window_strategy_by_size(spark, stats.rows),
        )

    def apply(self, materialized_df: DataFrame, transform: Step) -> DataFrame:
        """Apply a per-group transform to the small and large groups separately, then union the results."""
        small_df, large_df = (
            join_null_safe(materialized_df, self.keys, self.keys.columns, how)
            for how in ("anti", "semi")
        )
        return union_all(
            [transform(small_df, NativeWindows()), transform(large_df, self.windows)]
        )
