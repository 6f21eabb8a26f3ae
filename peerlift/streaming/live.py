"""Shared streaming utilities: file sources, query startup and incremental aggregation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from peerlift.columns import CLINIC_ID, MONTH
from peerlift.functions.frames import aggregate, derive_columns, union_all
from peerlift.sources.versioned import KeyedTable

# Partition expressions for live tables, so that a micro-batch reads only the months or clinics it affects.
MONTH_PARTITION_EXPR = f"year({MONTH}) * 100 + month({MONTH})"
CLINIC_PARTITION_EXPR = f"pmod(xxhash64({CLINIC_ID}), 64)"


@dataclass(frozen=True)
class Feed:
    """A landing folder used as a streaming source.

    ``every`` is the trigger interval. If it is unset, the query processes all available files and stops.
    """

    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)

    def parquet(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self.reader(spark).schema(schema).parquet(self.folder)


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: KeyedTable

    def drained(self) -> DataFrame:
        """Wait for an ``availableNow`` query to terminate, then read its table."""
        self.query.awaitTermination()
        return self.table.read()


def start_upsert_stream(
    table: KeyedTable,
    updates_df: DataFrame,
    feed: Feed,
    on_batch: Callable[[DataFrame, int], object] | None = None,
) -> LiveTable:
    """Start a streaming query that upserts ``updates_df`` into ``table``, delegating to ``on_batch`` if given.

    The checkpoint is stored next to the table, so a restarted query resumes where it stopped.
    """
    trigger = {"processingTime": feed.every} if feed.every else {"availableNow": True}
    writer = (
        updates_df.writeStream.outputMode("update")
        .foreachBatch(on_batch or table.merge)
        .trigger(**trigger)
    )
    return LiveTable(writer.start(checkpointLocation=f"{table.path}.checkpoint"), table)


def add_to_totals(
    totals: KeyedTable,
    deltas_df: DataFrame,
    affected_df: DataFrame,
    batch_id: int,
    max_columns: Sequence[str] = (),
) -> None:
    """Add a micro-batch's deltas to the pre-batch totals for the months in ``affected_df``.

    ``max_columns`` are aggregated with ``max`` instead of ``sum``.
    """
    value_columns = [name for name in totals.schema.names if name not in totals.key]
    previous_df = totals.read(
        before=batch_id, keys=affected_df.select(MONTH).distinct()
    )
    combined_df = aggregate(
        union_all([derive_columns(deltas_df, is_new="true"), previous_df]),
        totals.key,
        {
            name: f"max({name})" if name in max_columns else f"sum({name})"
            for name in value_columns
        },
        is_new="bool_or(is_new)",
    )
    totals.merge(combined_df.filter("is_new"), batch_id)


@dataclass(frozen=True)
class RollupSink:
    """A ``foreachBatch`` sink that maintains totals over keyed detail rows that later batches may update.

    ``contribution`` maps detail rows to rows of the totals table. Updating a detail row retracts its
    previous contribution, so only the batch's keys are looked up and no total is fully recomputed.
    """

    details: KeyedTable
    totals: KeyedTable
    contribution: Callable[[DataFrame], DataFrame]
    latest: Sequence[str]

    def __call__(self, updates_df: DataFrame, batch_id: int) -> None:
        current_df = self.details.merge(updates_df, batch_id)
        previous_df = self.details.read(before=batch_id, keys=current_df)
        retraction_exprs = {
            name: f"-{name}"
            for name in self.totals.schema.names
            if name not in (*self.totals.key, *self.latest)
        }
        deltas_df = union_all(
            [
                self.contribution(current_df),
                derive_columns(self.contribution(previous_df), retraction_exprs),
            ]
        )
        add_to_totals(self.totals, deltas_df, current_df, batch_id, self.latest)
