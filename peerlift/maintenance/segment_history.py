"""Size segment history by run month, for tracking clinics that move between segments."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from peerlift.columns import CLINIC_ID, MONTH, SALES, TIER
from peerlift.functions.frames import aggregate
from peerlift.functions.literals import literal, literals
from peerlift.functions.months import add_months
from peerlift.operators import segmentation
from peerlift.operators.series import encode_streak_expr
from peerlift.operators.windows import over, choose_window_strategy
from peerlift.settings import Settings
from peerlift.sources.scratch import materialize, scratch_scope

_HISTORY_SCHEMA = f"{CLINIC_ID} bigint, {TIER} string, monthly_sales double, sales_segment string, run_month date"


def _sales_run_rates(spine: DataFrame, run_months: Sequence[date]) -> DataFrame:
    """Compute run rates for all run months in one scan. Each clinic-month contributes to up to twelve of them."""
    start = literal(add_months(min(run_months), -11))
    end = literal(max(run_months))
    monthly_totals = aggregate(
        spine.filter(f"{MONTH} >= {start} AND {MONTH} <= {end}"),
        [CLINIC_ID, MONTH, TIER],
        sales=f"sum({SALES.source})",
        run_stamp=f"max({encode_streak_expr()})",
    )
    exploded = monthly_totals.repartition(CLINIC_ID).selectExpr(
        "*", f"explode(array({literals(run_months)})) AS run_month"
    )
    trailing_totals = aggregate(
        exploded.filter(f"run_month BETWEEN {MONTH} AND add_months({MONTH}, 11)"),
        [CLINIC_ID, "run_month"],
        {
            TIER: f"max({TIER})",
            "sales_12m": "sum(sales)",
            "volume_12m": "double(NULL)",
            "run_stamp": "max(run_stamp)",
        },
    )
    return segmentation.add_monthly_rates(trailing_totals)


@scratch_scope()
def backfill_segments(
    spine: DataFrame, run_months: Sequence[date], settings: Settings, store_dir: str
) -> None:
    """Segment clinics by sales for each run month, overwriting only those partitions of the history table."""
    rates = materialize(_sales_run_rates(spine, sorted(set(run_months))))
    windows = choose_window_strategy(rates, ["run_month"])
    rates = segmentation.with_size_thresholds(
        rates, settings, windows.percentiles, within=["run_month"]
    )
    history = segmentation.assign_size_segments(rates, settings).selectExpr(
        CLINIC_ID, TIER, "monthly_sales", "cluster AS sales_segment", "run_month"
    )
    writer = history.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(f"{store_dir}/segment_history", "overwrite", partitionBy="run_month")


def read_segment_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the history table and add each clinic's segment from exactly one month earlier, or null if missing."""
    window = over([CLINIC_ID], ["run_month"])
    previous = f"IF(lag(run_month) {window} = add_months(run_month, -1), lag(sales_segment) {window}, NULL)"
    history = spark.read.schema(_HISTORY_SCHEMA).parquet(f"{store_dir}/segment_history")
    return history.selectExpr(
        "run_month",
        CLINIC_ID,
        TIER,
        "monthly_sales",
        "sales_segment",
        f"{previous} AS previous_segment",
    )
