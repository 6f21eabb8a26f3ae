"""Aggregate the spine per series in bounded memory, regardless of file layout.

Spark runs a partial (map-side) aggregation in each scan task before shuffling. This helps when a task sees few
groups with many rows each. In a large spine stored by month, a task sees millions of series once each,
so it exhausts its memory, spills, and still shuffles as many rows as it read, only wider.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from peerlift.columns import CLINIC_ID, SERIES_KEYS
from peerlift.functions.frames import (
    ColumnExprs,
    aggregate,
    derive_columns,
    join_null_safe,
    repartition_by_keys,
    collect_aggregates,
    union_all,
)
from peerlift.operators.windows import LargeGroups
from peerlift.session import NARROW, fits_broadcast, get_max_task_rows, get_task_count
from peerlift.sources.scratch import materialize

# Skip cardinality estimation for tables up to this multiple of the per-task sort row limit.
_SMALL_TABLE = 4

# Hashes sampled from a task at the row limit; enough to estimate its group count to within a few percent.
_HASH_SAMPLE_SIZE = 4000

Step = Callable[[DataFrame], DataFrame]


def get_spine_task_count(rows: DataFrame) -> int | None:
    """Return the task count for the final stage of ``apply_aggregation``, or None if the input is small."""
    spark, row_count = rows.sparkSession, rows.count()
    return (
        get_task_count(spark, row_count, NARROW)
        if row_count > _SMALL_TABLE * get_max_task_rows(spark)
        else None
    )


def apply_aggregation(
    rows: DataFrame,
    keys: Sequence[str],
    agg_step: Step,
    next_step: Step | None = None,
    together: Sequence[str] = SERIES_KEYS,
    only_shrinks: bool = False,
) -> DataFrame:
    """Apply ``agg_step``, which must process each clinic independently and start by aggregating on ``keys``.

    If a scan task is estimated to see too many groups, the input is first repartitioned by clinic, with a task
    count based on its row count. Skewed clinics too large for one task skip this, as they do combine map-side.
    ``next_step`` runs on the result, with rows that share the ``together`` columns co-located in one partition.
    Set ``only_shrinks`` if omitting ``agg_step`` does not change the final result; repartitioned rows then skip it.
    """

    def aggregate_first(df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        return (
            next_step(repartition_by_keys(agg_step(df), together, num_tasks))
            if next_step
            else agg_step(df)
        )

    def repartition_first(df: DataFrame) -> DataFrame:
        df = _repartition_by_clinic(df, num_tasks)
        result = df if only_shrinks else agg_step(df)
        return next_step(result) if next_step else result

    num_tasks = get_spine_task_count(rows)
    if num_tasks is None or _estimate_max_groups_per_task(
        rows, keys
    ) <= get_max_task_rows(rows.sparkSession):
        return aggregate_first(rows, num_tasks)
    large_groups = LargeGroups.find(rows, [CLINIC_ID])
    if large_groups is None:
        return repartition_first(rows)
    regular_rows, skewed_rows = (
        rows.join(large_groups.keys, CLINIC_ID, how) for how in ("anti", "semi")
    )
    return union_all([repartition_first(regular_rows), aggregate_first(skewed_rows)])


def aggregate_spine(
    rows: DataFrame, keys: Sequence[str], columns: ColumnExprs
) -> DataFrame:
    """Run ``aggregate`` through ``apply_aggregation``. ``keys`` must include the clinic id."""
    return apply_aggregation(rows, keys, lambda df: aggregate(df, keys, columns))


def _repartition_by_clinic(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition by clinic. Item, tier and status strings dominate row size, so dictionary-encode them if possible."""
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    if string_cols:
        codes = materialize(
            derive_columns(
                rows.select(*string_cols).distinct(),
                _code="monotonically_increasing_id()",
            )
        )
        if fits_broadcast(rows.sparkSession, codes.count() * len(string_cols)):
            encoded = join_null_safe(rows, broadcast(codes), string_cols).drop(
                *string_cols
            )
            return (
                encoded.repartition(num_tasks, CLINIC_ID)
                .join(broadcast(codes), "_code", "left")
                .select(rows.columns)
            )
    return rows.repartition(num_tasks, CLINIC_ID)


def _estimate_max_groups_per_task(rows: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the largest per-task group count for plan selection. Hashes are sampled, as distinct counts are slow."""
    stride = max(get_max_task_rows(rows.sparkSession) // _HASH_SAMPLE_SIZE, 1)
    hashes = rows.selectExpr(
        "spark_partition_id() AS _task", f"xxhash64({', '.join(keys)}) AS _hash"
    )
    group_counts = aggregate(
        hashes.filter(f"_hash % {stride} = 0"),
        ["_task"],
        groups="approx_count_distinct(_hash)",
    )
    return stride * (collect_aggregates(group_counts, most="max(groups)").most or 0)
