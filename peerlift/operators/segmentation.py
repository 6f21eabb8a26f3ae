"""Segment clinics into peer groups by size and assign each clinic its next target segment.

``within`` lists additional grouping columns, such as a run month, within which clinics are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from peerlift.columns import (
    ACTION_COUNTS,
    CATEGORY,
    CLINIC_ID,
    MEASURES,
    MONTH,
    SALES,
    TIER,
    VOLUME,
    Measure,
    per_measure,
)
from peerlift.functions.frames import aggregate, derive_columns, union_all
from peerlift.functions.literals import literals, map_values, is_in, case_when
from peerlift.functions.numbers import safe_divide
from peerlift.operators.series import decode_streak_expr
from peerlift.operators.windows import Percentiles, WindowStrategy
from peerlift.settings import Settings

AddPercentiles = Callable[[DataFrame, Sequence[str], Percentiles], DataFrame]

# A rate within this tolerance of a threshold is treated as equal to it.
_TIE_TOLERANCE = 1e-7

OUTLIERS = "Outliers"
LOW_BAND = "Below 25th"
MIDDLE_BAND = "Between 25th-75th"
HIGH_BAND = "Above 75th"

# Maps each size class to its upper-bound threshold.
_SIZE_LIMITS = {"Small": "small_max", "Medium": "medium_max", "Large": "large_max"}
THRESHOLDS = ["outlier_cut", *_SIZE_LIMITS.values()]

# Segment progression: advance the band first, then the size class, then the tier group.
_NEXT_BAND = {LOW_BAND: MIDDLE_BAND, MIDDLE_BAND: HIGH_BAND, HIGH_BAND: LOW_BAND}
_NEXT_SIZE = {
    "Small": "Medium",
    "Medium": "Large",
    "Large": OUTLIERS,
    "XLarge": OUTLIERS,
    OUTLIERS: "Small",
}
_NEXT_TIER = {"C": "B", "B": "A"}


def compute_clinic_run_rate(profile: DataFrame) -> DataFrame:
    """Compute run rates per clinic present in the year ending at the run month, from a ``run_year_agg`` profile."""
    clinics = aggregate(
        profile.filter("in_run"),
        [CLINIC_ID],
        {
            TIER: "max(run_tier)",
            "num_disease_categories": f"bigint(size(collect_set({CATEGORY})))",
        }
        | per_measure(lambda m: {f"{m}_12m": f"sum(run_{m})"}),
        run_stamp="max(run_stamp)",
    )
    return add_monthly_rates(clinics)


def add_monthly_rates(clinics: DataFrame) -> DataFrame:
    """Divide 12-month totals by the number of active months, so that rates for new clinics are not understated."""
    return derive_columns(
        clinics,
        {"active_months": f"int(least({decode_streak_expr('run_stamp')}, 12))"}
        | per_measure(
            lambda m: {f"monthly_{m}": safe_divide(f"{m}_12m", "active_months")}
        ),
    ).drop("run_stamp")


def with_size_thresholds(
    rates: DataFrame,
    settings: Settings,
    add_percentiles: AddPercentiles,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each clinic's ``pool`` and the pool's ``THRESHOLDS``, prefixed by measure.

    The outlier cutoff is computed first; the size limits are percentiles of the rates strictly below it.
    """
    pools = settings.size_pools
    group_keys = [*within, "pool"]
    outlier_levels = [pool.outlier_level for pool in pools]
    size_levels = sorted({level for pool in pools for level in pool.size_levels})

    def outlier_cutoff_exprs(m: Measure) -> dict[str, str]:
        return {
            f"{m}_outlier_cut": case_when(
                "pool", {pool.name: f"{m}_cuts[{i}]" for i, pool in enumerate(pools)}
            )
        }

    def non_outlier_rate_expr(m: Measure) -> str:
        return (
            f"IF(monthly_{m} < {m}_outlier_cut - {_TIE_TOLERANCE}, monthly_{m}, NULL)"
        )

    def size_limit_exprs(m: Measure) -> dict[str, str]:
        limits_by_pool = {
            pool.name: f"array({', '.join(f'{m}_limits[{size_levels.index(level)}]' for level in pool.size_levels)})"
            for pool in pools
        }
        return {
            f"{m}_{limit}": f"get({case_when('pool', limits_by_pool)}, {i})"
            for i, limit in enumerate(_SIZE_LIMITS.values())
        }

    rates = derive_columns(
        rates,
        pool=map_values(
            TIER, {tier: pool.name for pool in pools for tier in pool.tiers}
        ),
    )
    rates = add_percentiles(
        rates,
        group_keys,
        per_measure(lambda m: {f"{m}_cuts": (f"monthly_{m}", outlier_levels)}),
    )
    rates = derive_columns(rates, per_measure(outlier_cutoff_exprs))
    rates = add_percentiles(
        rates,
        group_keys,
        per_measure(lambda m: {f"{m}_limits": (non_outlier_rate_expr(m), size_levels)}),
    )
    return derive_columns(rates, per_measure(size_limit_exprs)).drop(
        "sales_cuts", "volume_cuts", "sales_limits", "volume_limits"
    )


def build_threshold_table(rates: DataFrame, settings: Settings) -> DataFrame:
    """Reshape the output of ``with_size_thresholds`` to one row per pool and measure, including empty pools."""
    pool_names = [pool.name for pool in settings.size_pools]
    all_pools = rates.sparkSession.sql(
        f"SELECT explode(array({literals(pool_names)})) AS pool"
    )
    pool_thresholds = aggregate(
        union_all([rates.filter("pool IS NOT NULL"), all_pools]),
        ["pool"],
        per_measure(lambda m: {f"{m}_clinics": f"count(monthly_{m})"})
        | per_measure(
            lambda m: {f"{m}_{name}": f"max({m}_{name})" for name in THRESHOLDS}
        ),
    )
    columns = ["clinics", *THRESHOLDS]
    stack_args = ", ".join(
        f"'{m}', " + ", ".join(f"{m}_{name}" for name in columns) for m in MEASURES
    )
    return pool_thresholds.selectExpr(
        "pool",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, {', '.join(columns)})",
    )


def assign_size_segments(rates: DataFrame, settings: Settings) -> DataFrame:
    """Add ``tier_group`` and the size classes ``cluster`` and ``cluster_volume`` to rates with thresholds.

    A null rate matches no threshold, so it falls through to the pool's top size class.
    """
    top_size = map_values(
        "pool", {pool.name: pool.top_size for pool in settings.size_pools}
    )

    def size_class_exprs(m: Measure) -> dict[str, str]:
        size_cases = " ".join(
            f"WHEN monthly_{m} <= {m}_{limit} + {_TIE_TOLERANCE} THEN '{size}'"
            for size, limit in _SIZE_LIMITS.items()
        )
        outlier_case = (
            f"WHEN monthly_{m} >= {m}_outlier_cut - {_TIE_TOLERANCE} THEN '{OUTLIERS}'"
        )
        return {
            f"cluster{m.suffix}": f"CASE {outlier_case} {size_cases} ELSE {top_size} END"
        }

    return derive_columns(
        rates,
        per_measure(size_class_exprs),
        tier_group=f"IF({TIER} IN ('A', 'B'), {TIER}, 'C')",
    )


def assign_assortment_segments(
    clinics: DataFrame, settings: Settings, windows: WindowStrategy
) -> DataFrame:
    """Split size classes into narrow and broad assortments by category count, and add ``working_label``."""
    is_eligible = case_when(
        "pool",
        {
            pool.name: is_in("cluster", pool.assortment_sizes)
            for pool in settings.size_pools
        },
    )
    percentile_specs = {
        "narrow": ("num_disease_categories", [settings.narrow_assortment_level])
    }
    return derive_columns(
        windows.percentiles(clinics, ["pool", "cluster"], percentile_specs),
        p25_dc=f"IF({is_eligible}, narrow[0], NULL)",
        assortment_segment="""CASE WHEN num_disease_categories <= p25_dc THEN 'Reduce Assortment'
                                   WHEN num_disease_categories > p25_dc THEN 'Large Assortment' END""",
        working_label="coalesce(concat(cluster, ' - ', assortment_segment), cluster)",
    ).drop("narrow")


def assign_in_cluster_bands(clinics: DataFrame, windows: WindowStrategy) -> DataFrame:
    """Assign clinics to the bottom quartile, interquartile range or top quartile of their class, across tiers."""
    for m, label in ((SALES, "working_label"), (VOLUME, "cluster_volume")):
        clinics = windows.percentiles(
            clinics, [label], {f"{m}_quartiles": (f"monthly_{m}", [0.25, 0.75])}
        )
        band_expr = f"""CASE WHEN {label} = '{OUTLIERS}' THEN '{OUTLIERS}'
                        WHEN {label} IS NULL THEN '{MIDDLE_BAND}'
                        WHEN monthly_{m} <= {m}_quartiles[0] + {_TIE_TOLERANCE} THEN '{LOW_BAND}'
                        WHEN monthly_{m} > {m}_quartiles[1] + {_TIE_TOLERANCE} THEN '{HIGH_BAND}'
                        ELSE '{MIDDLE_BAND}' END"""
        clinics = derive_columns(clinics, {f"{m}_segment_in_cluster": band_expr})
    return clinics


def next_step(clinics: DataFrame) -> DataFrame:
    """Add the next target segment for sales and volume. The highest segment of the top tier maps to itself."""

    def next_step_exprs(m: Measure) -> dict[str, str]:
        size_column = f"cluster{m.suffix}"
        band_column = f"{m}_segment_in_cluster"
        advances_size = f"{band_column} <=> '{HIGH_BAND}'"
        advances_tier = f"{advances_size} AND {size_column} <=> '{OUTLIERS}'"
        can_advance = f"NOT ({advances_tier} AND NOT {is_in('tier_group', _NEXT_TIER)})"

        def transition_expr(
            predicate: str, column: str, transitions: dict[str, str]
        ) -> str:
            return f"IF({can_advance} AND {predicate}, {map_values(column, transitions, otherwise=column)}, {column})"

        return {
            f"next_step_tier_group{m.suffix}": transition_expr(
                advances_tier, "tier_group", _NEXT_TIER
            ),
            f"next_step_cluster{m.suffix}": transition_expr(
                advances_size, size_column, _NEXT_SIZE
            ),
            f"next_step_segment{m.suffix}": transition_expr(
                "true", band_column, _NEXT_BAND
            ),
        }

    return derive_columns(clinics, per_measure(next_step_exprs))


def summarize_activity(activity: DataFrame) -> DataFrame:
    """Return the total count and latest month of each field action per clinic. Also supports streaming input."""
    total_exprs = {
        f"total_{action}s": f"sum(coalesce({count_column}, 0))"
        for action, count_column in ACTION_COUNTS.items()
    }
    latest_exprs = {
        f"last_{action}": f"max(IF({count_column} > 0, {MONTH}, NULL))"
        for action, count_column in ACTION_COUNTS.items()
    }
    return aggregate(
        activity.filter(f"{CLINIC_ID} IS NOT NULL"),
        [CLINIC_ID],
        total_exprs | latest_exprs,
    )


def build_clinic_clusters(clinics: DataFrame, activity: DataFrame) -> DataFrame:
    """Add monthly averages for display, with nulls filled as 0, and join the field activity summary."""
    with_averages = derive_columns(
        clinics,
        per_measure(lambda m: {f"avg_monthly_{m}": f"coalesce(monthly_{m}, 0D)"}),
    )
    return with_averages.join(summarize_activity(activity), CLINIC_ID, "left")
