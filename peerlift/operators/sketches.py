"""Approximate aggregations using mergeable sketches: single pass, no sort, and fixed-size state per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerlift.columns import CLINIC_ID, ITEM_KEYS, MONTH, SALES, SERIES_KEYS
from peerlift.functions.frames import aggregate, derive_columns, join_null_safe
from peerlift.functions.literals import literals
from peerlift.functions.months import month_index
from peerlift.functions.numbers import ZERO_MONEY, round_score
from peerlift.operators.scoring import SCORE_GROUP, PERCENTILE_FEATURES, base_score
from peerlift.operators.windows import Percentiles, over
from peerlift.session import broadcast_if_small
from peerlift.sources.scratch import (
    materialize,
    materialize_compact,
    materialize_lookup,
)

# Relative rank errors of 0.01% and 0.1%, respectively.
_THRESHOLD_ACCURACY = 10_000
_STANDING_ACCURACY = 1_000

# Percentile ranks use a binary search over 127 quantiles, which adds under 0.4 points to the sketch's error.
_GRID_BITS = 7

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_K = 14


def approx_percentiles(
    df: DataFrame, group: Sequence[str], percentile_specs: Percentiles
) -> DataFrame:
    """Approximate ``WindowStrategy.percentiles``. Estimates are materialized so downstream steps see the same values."""
    percentile_exprs = {
        name: f"percentile_approx({value}, array({literals(levels)}), {_THRESHOLD_ACCURACY})"
        for name, (value, levels) in percentile_specs.items()
    }
    return join_null_safe(
        df, materialize_lookup(aggregate(df, group, percentile_exprs)), group
    )


def approx_percentile_score(features: DataFrame) -> DataFrame:
    """Approximate ``percentile_score`` to within 0.5 points without sorting or shuffling the series.

    Each group is reduced to a grid of evenly spaced quantiles per feature. The percentile rank is derived from the
    number of quantiles at or below the value, even with many ties. ``pct_new`` ranks a binary feature and is exact.
    """
    approx_columns = [name for name in PERCENTILE_FEATURES if name != "pct_new"]
    feature_exprs = [
        f"{round_score(PERCENTILE_FEATURES[name])} AS {name}_value"
        for name in approx_columns
    ]
    feature_values = materialize_compact(
        features.selectExpr(
            *SERIES_KEYS, *SCORE_GROUP, *feature_exprs, "pct_new_prod > 0 AS is_new"
        )
    )

    num_buckets = 2**_GRID_BITS
    levels = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    grid_exprs = {
        f"{name}_grid": f"percentile_approx({name}_value, array({levels}), {_STANDING_ACCURACY})"
        for name in approx_columns
    }
    group_quantiles = materialize(
        aggregate(
            feature_values, SCORE_GROUP, grid_exprs, not_new="avg(int(NOT is_new))"
        )
    )
    scored = join_null_safe(
        feature_values,
        broadcast_if_small(group_quantiles, group_quantiles.count() * num_buckets),
        SCORE_GROUP,
    )

    scored = derive_columns(scored, dict.fromkeys(approx_columns, "0"))
    for stride in (2**bit for bit in reversed(range(_GRID_BITS))):
        should_advance = {
            name: f"{name}_grid[{name} + {stride - 1}] <= {name}_value"
            for name in approx_columns
        }
        scored = derive_columns(
            scored,
            {
                name: f"{name} + IF({predicate}, {stride}, 0)"
                for name, predicate in should_advance.items()
            },
        )
    rank_exprs = {name: f"({name} + 0.5D) / {num_buckets}" for name in approx_columns}
    return base_score(
        derive_columns(scored, rank_exprs, pct_new="IF(is_new, 1D, not_new)").drop(
            *grid_exprs
        )
    )


def approx_item_penetration(spine: DataFrame) -> DataFrame:
    """Estimate each item's distinct buyers per month and rolling year by merging monthly HyperLogLog sketches."""
    monthly_sketches = aggregate(
        spine,
        [*ITEM_KEYS, MONTH],
        buyers=f"hll_sketch_agg(IF({SALES.source} > 0, {CLINIC_ID}, NULL), {_HLL_LG_K})",
        sales=f"coalesce(sum({SALES.source}), {ZERO_MONEY})",
    )
    rolling_year = over(ITEM_KEYS, [month_index(MONTH)], "RANGE 11 PRECEDING")
    return monthly_sketches.selectExpr(
        *ITEM_KEYS,
        MONTH,
        "hll_sketch_estimate(buyers) AS buyers_month",
        f"hll_sketch_estimate(hll_union_agg(buyers) {rolling_year}) AS buyers_12m",
        "sales",
    )
