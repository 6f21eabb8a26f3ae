"""Streaming aggregations over the field activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlift.columns import ACTION_COUNTS, CLINIC_ID, MONTH, TERRITORY
from peerlift.functions.frames import aggregate
from peerlift.operators.segmentation import summarize_activity
from peerlift.sources.schemas import FIELD_ACTIVITY
from peerlift.sources.versioned import KeyedTable
from peerlift.streaming.live import (
    MONTH_PARTITION_EXPR,
    Feed,
    LiveTable,
    RollupSink,
    start_upsert_stream,
)

_ACTION_COUNT_AGGS = {
    f"{action_type}s": f"sum(coalesce({column}, 0))"
    for action_type, column in ACTION_COUNTS.items()
}


def track_activity_summary(
    spark: SparkSession, feed: Feed, output_dir: str
) -> LiveTable:
    """Start a stream that maintains each clinic's action totals and latest action months."""
    summary_df = summarize_activity(feed.parquet(spark, FIELD_ACTIVITY))
    return start_upsert_stream(
        KeyedTable(
            spark, f"{output_dir}/activity_summary", [CLINIC_ID], summary_df.schema
        ),
        summary_df,
        feed,
    )


def track_territory_activity(
    spark: SparkSession, feed: Feed, actions_df: DataFrame, output_dir: str
) -> LiveTable:
    """Start a stream that maintains action totals and the exact count of sampled clinics per territory and month.

    State is keyed by clinic and month, and territories are joined afterwards, so neither a large
    account nor a large territory creates a hot key. If territory assignments change in ``actions_df``,
    rebuild in a new ``output_dir``.
    """
    activity_df = feed.parquet(spark, FIELD_ACTIVITY).filter(
        f"{CLINIC_ID} IS NOT NULL AND {MONTH} IS NOT NULL"
    )
    monthly_df = aggregate(
        activity_df,
        [CLINIC_ID, MONTH],
        _ACTION_COUNT_AGGS,
        sampled_clinics="max(IF(num_samples > 0, 1L, 0L))",
        last_loaded_at="max(loaded_at)",
    )

    def map_to_territory(df: DataFrame) -> DataFrame:
        return df.join(
            actions_df.selectExpr(CLINIC_ID, TERRITORY), CLINIC_ID, "left"
        ).selectExpr(
            f"coalesce({TERRITORY}, 'Unassigned') AS territory",
            MONTH,
            *_ACTION_COUNT_AGGS,
            "sampled_clinics",
            "last_loaded_at",
        )

    details = KeyedTable(
        spark,
        f"{output_dir}/clinic_activity",
        [CLINIC_ID, MONTH],
        monthly_df.schema,
        part=MONTH_PARTITION_EXPR,
    )
    schema = map_to_territory(monthly_df).schema
    totals = KeyedTable(
        spark,
        f"{output_dir}/territory_activity",
        ["territory", MONTH],
        schema,
        part=MONTH_PARTITION_EXPR,
    )
    return start_upsert_stream(
        totals,
        monthly_df,
        feed,
        RollupSink(details, totals, map_to_territory, latest=["last_loaded_at"]),
    )


def flag_over_cap(territory_activity_df: DataFrame, sample_cap: int) -> DataFrame:
    """Flag the months in which a territory's number of sampled clinics exceeds ``sample_cap``."""
    return territory_activity_df.selectExpr(
        "territory",
        MONTH,
        *_ACTION_COUNT_AGGS,
        "sampled_clinics",
        f"sampled_clinics > {sample_cap} AS over_cap",
        "last_loaded_at",
    )
