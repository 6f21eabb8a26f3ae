"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor, and gives later steps column
pruning and true size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from peerlift.session import NARROW, WIDE, broadcast_if_small, side_jobs
from peerlift.sources import files
from peerlift.sources.splits import COMPACT_WRITE_OPTIONS, read_in_splits

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when its ``scratch_scope`` exits or, without one, on application exit."""
    temp_folder = files.TemporaryFolder(spark, _get_shared_folder(spark))
    exit_stack = _scope.get()
    if exit_stack is not None:
        exit_stack.callback(temp_folder.remove)
    return temp_folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Results must be persisted elsewhere first."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def store(
    df: DataFrame, folder: str, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` with ``df`` and read it back."""
    path = f"{folder}/{name}"
    df.write.mode("overwrite").options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_compact(
    df: DataFrame, folder: str, name: str, share: float = WIDE
) -> DataFrame:
    """Store many narrow, repetitive rows with stronger compression and read them back with ``read_in_splits``."""
    store(df, folder, name, COMPACT_WRITE_OPTIONS)
    return read_in_splits(df.sparkSession, f"{folder}/{name}", df.schema, share)


def store_all(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several tables concurrently with ``store_compact``, using each keyword as the table name."""
    with side_jobs(next(iter(tables.values())).sparkSession) as submit:
        futures = {
            name: submit(store_compact, df, folder, name, NARROW)
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}


def store_empty(spark: SparkSession, folder: str, name: str) -> None:
    """Overwrite the job output ``name`` in ``folder`` with an empty one that has no data files, ready for new tables."""
    spark.range(0).selectExpr("id", "id AS part").write.parquet(
        f"{folder}/{name}", "overwrite", partitionBy="part"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage so that downstream steps can reuse it without recomputation."""
    return store(df, create_scratch_folder(df.sparkSession), "rows")


def materialize_compact(df: DataFrame, share: float = WIDE) -> DataFrame:
    """Materialize ``df`` using ``store_compact``."""
    return store_compact(df, create_scratch_folder(df.sparkSession), "rows", share)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for a join, and add a broadcast hint if it is small enough."""
    materialized_df = materialize(df)
    return broadcast_if_small(materialized_df, materialized_df.count())
