"""Queries that stream all available files of a Parquet table in ``data_dir`` and return the resulting table.

With a ``store_dir``, later calls resume from the checkpoint and process only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlift.settings import DEFAULT_SETTINGS, Settings
from peerlift.sources.scratch import create_scratch_folder
from peerlift.sources.tables import Sources
from peerlift.streaming import field_work, sales
from peerlift.streaming.live import Feed


def _create_feed(data_dir: str, table_name: str) -> Feed:
    """Create a feed with a glob path, which works whether the table is a folder or a single file."""
    return Feed(f"{data_dir}/{{{table_name}.parquet}}")


def stream_revised_item_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the spine revisions and return sales per item and month."""
    feed = _create_feed(data_dir, "spine_revisions")
    output_dir = store_dir or create_scratch_folder(spark)
    return sales.track_revised_item_sales(spark, feed, output_dir).drained()


def stream_lost_series(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream the sales spine and return the watch list of clinic items whose current status is lost."""
    feed = _create_feed(data_dir, "sales_spine")
    output_dir = store_dir or create_scratch_folder(spark)
    return sales.watch_lost_series(spark, feed, output_dir).drained()


def stream_activity_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream field activity and return each clinic's action totals and latest action months."""
    feed = _create_feed(data_dir, "field_activity")
    output_dir = store_dir or create_scratch_folder(spark)
    return field_work.track_activity_summary(spark, feed, output_dir).drained()


def stream_territory_activity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Stream field activity and return totals per territory and month, flagging months that exceed the sample cap."""
    feed = _create_feed(data_dir, "field_activity")
    output_dir = store_dir or create_scratch_folder(spark)
    live_table = field_work.track_territory_activity(
        spark, feed, Sources.parquet(spark, data_dir).actions, output_dir
    )
    return field_work.flag_over_cap(live_table.drained(), settings.sample_cap)
