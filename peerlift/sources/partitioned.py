"""Partitioned table writes that avoid a sort or shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerlift.session import transfer_to_session, clone_session
from peerlift.sources.splits import COMPACT_WRITE_OPTIONS

# Enough for ten years of monthly partitions. Beyond that, a task falls back to sorting its remaining rows.
_CONCURRENT_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": "120"}


def write_partitioned(df: DataFrame, folder: str, partition_column: str) -> None:
    """Overwrite ``folder`` with ``df`` as Parquet, partitioned by a low-cardinality ``partition_column``.

    By default each task sorts its rows by the partition column, spilling if there are many. Concurrent writers
    keep one file open per value instead. This is a session-level setting, so the write runs in a cloned session.
    """
    output_df = transfer_to_session(
        df, clone_session(df.sparkSession, _CONCURRENT_WRITER_OPTIONS)
    )
    output_df.write.options(**COMPACT_WRITE_OPTIONS).parquet(
        folder, "overwrite", partitionBy=partition_column
    )
