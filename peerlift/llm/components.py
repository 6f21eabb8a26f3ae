"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

A node's neighbours are aggregated to their minimum and joined back, never collected into a list, so node
degree is unbounded. Each iteration is materialized, and the iteration count is logarithmic in component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from peerlift.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``component_id``, the smallest reachable id.

    The smallest id of each component is omitted from the ``doc_id`` column.
    """
    edges = pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = materialize(edges.filter("high > low").distinct())
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component_id")
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    edges_with_min = edges.join(
        _min_neighbours(edges).toDF("low", "lowest"), "low", "left"
    )
    return edges_with_min.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    edges_with_min = edges.join(_min_neighbours(edges), "high")
    return edges_with_min.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS is_inner")
    )
    return nodes.filter("is_inner").count() == 0
