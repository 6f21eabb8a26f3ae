"""Maintenance jobs on the Parquet tables in ``data_dir``. Each returns the table it maintains.

The table persists across calls in ``store_dir`` if one is given; otherwise it is written to scratch space.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from peerlift.functions.months import add_months
from peerlift.maintenance.segment_history import backfill_segments, read_segment_history
from peerlift.plans.outlook import Facts, Outlook
from peerlift.settings import DEFAULT_SETTINGS, Settings
from peerlift.sources.scratch import create_scratch_folder, scratch_scope
from peerlift.sources.tables import Sources


def segment_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Backfill each clinic's size segment for the run month and the previous eleven, and return the history."""
    output_dir = store_dir or create_scratch_folder(spark)
    run_months = [add_months(settings.run_month, -offset) for offset in range(12)]
    backfill_segments(
        Sources.parquet(spark, data_dir).spine, run_months, settings, output_dir
    )
    return read_segment_history(spark, output_dir)
