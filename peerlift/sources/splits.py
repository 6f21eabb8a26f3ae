"""Input split sizing for Parquet tables that compress to a few bytes per row.

Spark sizes scan tasks in bytes, so by default one task would have to sort or hash tens of millions of such rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from peerlift.session import transfer_to_session, clone_session, get_max_task_rows
from peerlift.sources import files

# Write options for these tables. A row group cannot be split across tasks, so limit its row count.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "100000",
}

_MIN_SPLIT_BYTES = 64 << 10


def read_in_splits(
    spark: SparkSession, path: str, schema: StructType, share: float
) -> DataFrame:
    """Read a table with about ``share`` times ``get_max_task_rows`` rows per scan task, as far as row groups allow.

    Split sizes depend on the config of the session that opens the files, so large tables use a cloned session.
    """
    df = spark.read.schema(schema).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if files.size(spark, path) <= parallelism * _MIN_SPLIT_BYTES:
        return df
    task_count = math.ceil(df.count() / (share * get_max_task_rows(spark)))
    if task_count <= parallelism:
        return df
    split_options = {
        "spark.sql.files.minPartitionNum": str(task_count),
        "spark.sql.files.openCostInBytes": str(_MIN_SPLIT_BYTES),
    }
    return transfer_to_session(
        clone_session(spark, split_options).read.schema(schema).parquet(path), spark
    )
