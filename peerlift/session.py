"""Spark session setup and the size thresholds used to select execution strategies."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_TASK_ROWS_KEY = "spark.peerlift.maxTaskRows"
MAX_BROADCAST_ROWS_KEY = "spark.peerlift.maxBroadcastRows"
_DEFAULT_ROW_LIMIT = "500000"

# Target rows per task for large tables, as multiples of the ``MAX_TASK_ROWS_KEY`` limit:
# NARROW for source rows, WIDE for series rows with all their fact columns.
NARROW, WIDE = 2, 0.5

STARTUP_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # A run generates several hundred classes and reuses most. The default of 100 can only be changed at startup.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # These tables compress to a few bytes per row, so Spark's default minimum file split and shuffle
    # partition sizes would put most of a medium-sized table on one core. Large tables are not affected.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Partial aggregates are mostly nulls and zeros. With a spine stored by month, this halves the first shuffle.
    "spark.io.compression.codec": "zstd",
    # Allow one sketch per item and month. Above this many groups, a task falls back to sorting its whole input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state grows with the number of series, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(app_name: str = "peerlift") -> SparkSession:
    """Return the active session unchanged, or create one with ``STARTUP_OPTIONS``.

    Settings passed to ``spark-submit`` take precedence.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    # spark-submit settings are only readable after the JVM has started.
    SparkContext._ensure_initialized()
    options = STARTUP_OPTIONS | dict(SparkConf().getAll())
    return SparkSession.builder.config(map=options).appName(app_name).getOrCreate()


def clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Clone the session with ``options`` as config overrides, without affecting the caller's jobs."""
    cloned_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | options
    ).items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def transfer_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``df`` to another session of the same application through a global temporary view."""
    view_name = f"peerlift_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def side_jobs(
    spark: SparkSession, max_workers: int = 4
) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(job, *args)``, which runs independent Spark jobs concurrently so small ones use idle cores.

    Jobs start in submission order. Exiting the block waits for all of them and raises the first failure. If the
    block itself raises, pending jobs are cancelled.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(max_workers=max_workers) as pool:

        def submit(job: Callable[..., object], *args: object) -> Future:
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(job), *args
                )
            )
            return futures[-1]

        try:
            yield submit
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise
    for future in futures:
        future.result()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of the shuffle files left by completed steps.

    Spark only removes them after a driver garbage collection, which can be 30 minutes away on an idle driver.
    """
    # The most recent query stays referenced until another one runs.
    spark.sql("SELECT 1").collect()
    spark._jvm.System.gc()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, _DEFAULT_ROW_LIMIT))


def get_task_count(
    spark: SparkSession, row_count: int, share: float = WIDE
) -> int | None:
    """Return the number of tasks for ``row_count`` rows, or None if they fit in one task.

    Each task targets ``share`` times the task row limit. The count is at least the default parallelism.
    """
    limit = get_max_task_rows(spark)
    return (
        max(
            math.ceil(row_count / (share * limit)),
            spark.sparkContext.defaultParallelism,
        )
        if row_count > limit
        else None
    )


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    """Return whether a narrow lookup table with ``row_count`` rows is small enough to broadcast."""
    return row_count <= int(spark.conf.get(MAX_BROADCAST_ROWS_KEY, _DEFAULT_ROW_LIMIT))


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count``, a measured upper bound, is within the limit; else keep the shuffle join."""
    return (
        broadcast(lookup_df)
        if fits_broadcast(lookup_df.sparkSession, row_count)
        else lookup_df
    )
