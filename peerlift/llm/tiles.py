"""Partition the cross product of each group's left and right rows into tiles of bounded size, to handle skew."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, inline, struct

from peerlift.llm.batches import with_batch_columns
from peerlift.sources.scratch import materialize


def assign_tiles(df: DataFrame, together: str = "doc_id") -> DataFrame:
    """Add ``tile`` to rows of ``group``, ``doc_id``, ``is_left`` and ``load``, replicating each row across its tiles.

    Each side of a group is hash-partitioned by ``together`` into blocks with a total load of about 1. A tile pairs
    one left block with one right block, so every left-right pair of rows in a group appears in exactly one tile.
    """
    df = materialize(df)
    block_counts = df.groupBy("group").agg(
        expr("ceil(sum(if(is_left, load, 0))) AS left_blocks"),
        expr("ceil(sum(if(is_left, 0, load))) AS right_blocks"),
    )
    return (
        df.join(
            materialize(block_counts.filter("left_blocks > 1 OR right_blocks > 1")),
            "group",
            "left",
        )
        .selectExpr(
            *df.columns,
            f"pmod(xxhash64({together}), greatest(if(is_left, left_blocks, right_blocks), 1)) AS own",
            "explode(sequence(0, greatest(if(is_left, right_blocks, left_blocks), 1) - 1)) AS other",
        )
        .selectExpr(
            *df.columns,
            "xxhash64(group, if(is_left, own, other), if(is_left, other, own)) AS tile",
        )
    )


def apply_per_tile(
    df: DataFrame, func: Callable[[pa.StructArray], list[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each tile's distinct rows and flatten the results. Rows are deduplicated before the shuffle."""
    tiles = df.groupBy("tile").agg(
        collect_set(struct(*df.drop("tile").columns)).alias("members")
    )
    results = with_batch_columns(
        tiles,
        f"made array<struct<{schema}>>",
        lambda batch: [[func(tile.values) for tile in batch]],
        col("members"),
    )
    return results.select(inline("made"))
