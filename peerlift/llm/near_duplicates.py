"""Near-duplicate document clustering using fast similarity sketches, LSH banding and exact verification.

Two documents match when the Jaccard similarity of their shingle sets meets the threshold.
Documents whose sketches are equal in a band share a bucket, and every pair in a bucket is a
candidate. Bucket sizes are not capped, but candidate pairs are never materialized:

1. Documents with identical shingle sets are deduplicated to the one with the minimum id.
2. Each remaining document is verified against its most frequent bucket leader, and against a block of
   that leader's other followers. This resolves a cluster of near-identical documents in linear time.
3. Only buckets that still span multiple components can contain further matches. In those, members outside
   the largest component are compared with all members by sketch, one tile at a time. Pairs that pass this
   filter are then verified on their full shingle sets.

With the default 32 bands of 4 rows, the false negative rate at similarity 0.8 is below 1e-7. Every match is
verified on the full shingle sets, with shingles compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, mode, struct

from peerlift.llm.batches import with_batch_columns
from peerlift.llm.columns import whole_text, apply_with_passthrough
from peerlift.llm.components import connected_components
from peerlift.llm.similarity_sketch import (
    min_matching_coordinates,
    pairwise_intersection_sizes,
    shingle_sets,
    sketch_sets,
)
from peerlift.llm.tiles import assign_tiles, apply_per_tile
from peerlift.sources.scratch import materialize, materialize_lookup

_SKETCH_FALSE_NEGATIVE_RATE = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Near-duplicate matching parameters. The two block sizes limit task memory and do not affect matching."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 4
    block_docs: int = 512
    block_bytes: int = 2 << 20

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of equal sketch coordinates for a pair to be a plausible match."""
        return min_matching_coordinates(
            self.bands * self.band_rows, self.threshold, _SKETCH_FALSE_NEGATIVE_RATE
        )

    def sketch(self, texts: pa.Array) -> list[list]:
        """Compute the size, digest and sketch of each text's shingle set."""
        sets = shingle_sets(texts, self.shingle_words)
        sketches = sketch_sets(sets, self.bands * self.band_rows)
        return [
            [len(s) for s in sets],
            [xxhash.xxh3_128_digest(s) for s in sets],
            [*map(bytes, sketches)],
        ]

    def reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether ``numerator / denominator`` meets the threshold, using exact arithmetic."""
        threshold = Fraction(str(self.threshold))
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def spanning_links(self, tile: pa.StructArray) -> list[tuple[int, int]]:
        """Verify a tile on full shingle sets and link each document to the minimum id in its local component."""
        ids = tile.field("doc_id").to_numpy()
        intersections = pairwise_intersection_sizes(
            shingle_sets(tile.field("text"), self.shingle_words)
        )
        sizes = intersections.diagonal()
        adjacency = (intersections > 0) & self.reaches(
            intersections, sizes[:, None] + sizes - intersections
        )
        labels = ids
        while not np.array_equal(
            labels,
            new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1),
        ):
            labels = new_labels
        return [
            edge
            for edge in zip(ids.tolist(), labels.tolist(), strict=True)
            if edge[0] != edge[1]
        ]

    def meetings(self, tile: pa.StructArray) -> list[tuple[int, int, bool, float]]:
        """Route each unresolved pair that passes the sketch and size filters to the cell of one of its documents.

        Pairs that also collide in a band before this tile's are skipped, since that band's bucket handles them.
        """
        ids, cells, components, sizes, loads, is_left = (
            tile.field(name).to_numpy(zero_copy_only=False)
            for name in (
                "doc_id",
                "cell",
                "component_id",
                "n_shingles",
                "load",
                "is_left",
            )
        )
        sketches = np.frombuffer(b"".join(tile.field("sketch").to_pylist()), np.uint16)
        sketches = sketches.reshape(len(tile), self.bands, self.band_rows)
        band = (sketches == sketches[0]).all(axis=(0, 2)).argmax()
        cell_ids, cell_indices = np.unique(cells, return_inverse=True)
        is_assigned = np.zeros((len(cell_ids), len(tile)), bool)
        for i in np.flatnonzero(is_left):
            is_similar_size = self.reaches(
                np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
            )
            candidates = np.flatnonzero(
                ~is_left
                & (components != components[i])
                & (cells != cells[i])
                & is_similar_size
            )
            matches = sketches[candidates] == sketches[i]
            shares_earlier_band = matches[:, :band].all(axis=2).any(axis=1)
            candidates = candidates[
                (matches.sum(axis=(1, 2)) >= self.least_agreement)
                & ~shares_earlier_band
            ]
            target_cells = np.where(
                components[candidates] < components[i],
                cell_indices[candidates],
                cell_indices[i],
            )
            is_assigned[target_cells, candidates] = is_assigned[target_cells, i] = True
        target_cells, members = np.nonzero(is_assigned)
        columns = (
            cell_ids[target_cells],
            ids[members],
            cell_indices[members] == target_cells,
            loads[members],
        )
        return list(zip(*(column.tolist() for column in columns), strict=True))


DEFAULT_MATCH_CONFIG = MatchConfig()


def near_duplicate_groups(
    docs: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size has
    one shingle. A null or blank text has none and matches nothing. ``component_id`` is the minimum id in the
    connected component, and that document is kept. Rows that share an id count as one document. A row with a
    null id matches nothing, has a null component and is kept. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    load_sql = f"CAST(least(1, greatest(1 / {config.block_docs}, octet_length(text) / {config.block_bytes})) AS double)"
    sketched = with_batch_columns(
        texts, "n_shingles long, digest binary, sketch binary", config.sketch
    )
    sketched = materialize(sketched.withColumn("load", expr(load_sql)).drop("text"))

    eligible = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicate_digests = (
        eligible.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    eligible = eligible.join(
        materialize_lookup(duplicate_digests.drop("n")), "digest", "left"
    )
    duplicate_edges = eligible.filter("doc_id > first").select("doc_id", "first")
    unique_docs = eligible.filter("first IS NULL OR doc_id = first")

    members = _bucket_members(unique_docs, config)
    star_tiles = materialize_lookup(_star_tiles(members))
    star_components = connected_components(
        _verify_candidates(star_tiles, texts, config)
    )
    remaining_edges = _verify_candidates(
        materialize_lookup(
            _remaining_tiles(members, star_tiles, star_components, unique_docs, config)
        ),
        texts,
        config,
    )
    components = connected_components(
        star_components.union(remaining_edges).union(duplicate_edges)
    )
    return sketched.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
    )


def _bucket_members(unique_docs: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``load`` and ``leader`` (minimum id) for LSH buckets with multiple documents."""
    band_bytes = 2 * config.band_rows
    starts = range(1, config.bands * band_bytes, band_bytes)
    bucket_keys = ", ".join(
        f"xxhash64({start}, substring(sketch, {start}, {band_bytes}))"
        for start in starts
    )
    banded = unique_docs.selectExpr(
        "doc_id", "load", f"explode(array({bucket_keys})) AS bucket"
    )
    id_ranges = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return materialize(
        banded.join(
            materialize_lookup(id_ranges.filter("leader < last").drop("last")), "bucket"
        )
    )


def _star_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair a leader (left side) with a block of its followers."""
    followers = (
        members.filter("doc_id > leader")
        .groupBy("doc_id")
        .agg(
            mode("leader", deterministic=True).alias("group"),
            F.max("load").alias("load"),
        )
    )
    leaders = followers.selectExpr(
        "group AS doc_id", "group", "0D AS load", "true AS is_left"
    ).distinct()
    return assign_tiles(
        leaders.unionByName(followers.withColumn("is_left", lit(False)))
    )


def _remaining_tiles(
    members: DataFrame,
    star_tiles: DataFrame,
    star_components: DataFrame,
    unique_docs: DataFrame,
    config: MatchConfig,
) -> DataFrame:
    """Build tiles covering every potentially similar pair that shares a bucket but spans two components.

    A document's cell is the star tile in which it was verified, if any. Grouping by cell shuffles a text once
    for all its candidates in that cell, regardless of which or how many buckets they share.
    """
    labeled = members.join(star_components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )
    mixed_buckets = (
        labeled.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(component_id, count) AS largest"),
            expr("count(*) > 1 AS is_mixed"),
        )
        .filter("is_mixed")
    )
    cells = star_tiles.groupBy("doc_id").agg(
        expr("coalesce(min(tile) FILTER (WHERE NOT is_left), min(tile)) AS cell")
    )
    unresolved = labeled.join(materialize_lookup(mixed_buckets), "bucket").join(
        cells, "doc_id", "left"
    )
    join_sides = unresolved.selectExpr(
        "bucket AS group",
        "doc_id",
        "coalesce(cell, xxhash64(doc_id)) AS cell",
        "component_id",
        f"1 / {config.block_docs} AS load",
        "explode(if(component_id = largest, array(false), array(false, true))) AS is_left",
    )
    banded_ids = members.select("doc_id").distinct()
    sketches = unique_docs.select("doc_id", "n_shingles", "sketch", "load").join(
        banded_ids, "doc_id"
    )
    tiles = (
        assign_tiles(join_sides, together="cell")
        .drop("group", "load")
        .join(sketches, "doc_id")
    )
    candidates = apply_per_tile(
        tiles, config.meetings, "group long, doc_id long, is_left boolean, load double"
    )
    return assign_tiles(candidates.distinct())


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: MatchConfig
) -> DataFrame:
    return apply_per_tile(
        texts.join(tiles.select("doc_id", "tile"), "doc_id"),
        config.spanning_links,
        "a long, b long",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Drop near duplicates, leaving kept rows unchanged. Rows sharing an id are deduplicated deterministically."""
    id_counts = (
        near_duplicate_groups(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize_lookup(id_counts.filter("NOT kept OR count > 1"))

    def deduplicate(df: DataFrame) -> DataFrame:
        duplicates_by_id = df.join(
            duplicate_ids.filter("kept"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        row = struct(*df.columns)
        deduplicated = duplicates_by_id.agg(
            min_by(row, row.cast("string")).alias("row")
        ).select("row.*")
        return df.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)

    return apply_with_passthrough(docs, deduplicate)
