"""Builders for the nine output tables of a run, using their published schemas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from peerlift.columns import (
    ACTION_COUNTS,
    CLINIC_ID,
    CLINIC_NAME,
    CLINIC_STATUS,
    ITEM_KEYS,
    MEASURES,
    PEER_GROUP_KEYS,
    SERIES_KEYS,
    STATUS,
    TERRITORY,
    TIER,
)
from peerlift.operators import (
    allocation,
    opportunity,
    report,
    seasonality,
    segmentation,
)
from peerlift.plans.field_plan import FieldPlan
from peerlift.plans.outlook import BAND_COLUMNS, NEXT_STEP_COLUMNS


def expand_measure_columns(*patterns: str) -> list[str]:
    """Expand each column pattern for sales and then volume; ``{m}`` is the measure and ``{m.suffix}`` its suffix."""
    return [pattern.format(m=m) for pattern in patterns for m in MEASURES]


ACTION_HISTORY_COLUMNS = [
    *(f"total_{kind}s" for kind in ACTION_COUNTS),
    *(f"last_{kind}" for kind in ACTION_COUNTS),
]
MIX_COLUMNS = expand_measure_columns(
    "clinic_avg_monthly_{m}", "clinic_total_avg_{m}", "clinic_dc_share{m.suffix}"
)
SEASON_SHARE_COLUMNS = expand_measure_columns(
    "cluster_{m}_distribution_monthly", "clinic_{m}_distribution_monthly"
)
GAP_COLUMNS = ["sales_gap", "new_total_sales", "max_share"]


def clinic_clusters(plan: FieldPlan) -> DataFrame:
    clinics = segmentation.build_clinic_clusters(
        plan.outlook.segments, plan.outlook.sources.activity
    )
    segment_columns = [
        "cluster",
        "sales_segment_in_cluster",
        "cluster_volume",
        "volume_segment_in_cluster",
    ]
    return clinics.selectExpr(
        CLINIC_ID,
        TIER,
        *expand_measure_columns("avg_monthly_{m}"),
        *segment_columns,
        *ACTION_HISTORY_COLUMNS,
    )


def next_step(plan: FieldPlan) -> DataFrame:
    next_step_columns = [
        f"next_step_{level}{m.suffix}"
        for m in MEASURES
        for level in ("tier_group", "cluster", "segment")
    ]
    return plan.outlook.segments.selectExpr(
        CLINIC_ID, TIER, "cluster", *BAND_COLUMNS, "tier_group", *next_step_columns
    )


def clinic_distributions(plan: FieldPlan) -> DataFrame:
    return seasonality.compute_clinic_distributions(plan.outlook.buying_months)


def cluster_distributions(plan: FieldPlan) -> DataFrame:
    return plan.outlook.peer_distributions


def clinic_opportunity(plan: FieldPlan) -> DataFrame:
    sized_series = plan.outlook.with_segments(
        opportunity.add_yoy_trend(plan.outlook.opportunity.filter("is_sized"))
    )
    return sized_series.selectExpr(
        CLINIC_ID,
        f"clinic_tier AS {TIER}",
        *PEER_GROUP_KEYS,
        *BAND_COLUMNS,
        *NEXT_STEP_COLUMNS,
        *ITEM_KEYS,
        *MIX_COLUMNS,
        "top_category",
        "top_species",
        *expand_measure_columns(
            "cluster_avg_monthly_{m}", "cluster_dc_share{m.suffix}"
        ),
        f"current_status AS {STATUS}",
        *expand_measure_columns("lost_monthly_{m}", "ly_monthly_{m}"),
        *GAP_COLUMNS,
        "new_expected_monthly_sales",
        *expand_measure_columns(
            "trend_pct{m.suffix}",
            "double(NULL) AS growth_pct{m.suffix}",
            "opportunity{m.suffix}",
        ),
    )


def forecast_opportunity(plan: FieldPlan) -> DataFrame:
    outlook = plan.outlook
    targets = outlook.with_segments(outlook.targets)
    if outlook.store_steps:
        # Peers repeat the same high-precision seasonal shares; gzip only compresses them well if the rows are adjacent.
        targets = targets.sortWithinPartitions(
            *PEER_GROUP_KEYS, *ITEM_KEYS, STATUS, *BAND_COLUMNS, CLINIC_ID
        )
    return outlook.forecast(targets).selectExpr(
        "forecast_month",
        *SERIES_KEYS,
        TIER,
        *PEER_GROUP_KEYS,
        *BAND_COLUMNS,
        CLINIC_STATUS,
        STATUS,
        *expand_measure_columns(
            "new_expected_12_months_{m}", "clinic_avg_monthly_{m}", "ly_monthly_{m}"
        ),
        *SEASON_SHARE_COLUMNS,
        *expand_measure_columns(
            "new_expected_12_months_opportunity{m.suffix}",
            "final_monthly_opportunity{m.suffix}",
        ),
        "month_number",
    )


def final_opportunity(plan: FieldPlan) -> DataFrame:
    outlook = plan.outlook
    return outlook.forecast(
        plan.with_actions(outlook.with_segments(outlook.targets))
    ).selectExpr(
        "forecast_month",
        CLINIC_ID,
        TERRITORY,
        TIER,
        *PEER_GROUP_KEYS,
        *BAND_COLUMNS,
        *ITEM_KEYS,
        CLINIC_STATUS,
        STATUS,
        *expand_measure_columns(
            "new_expected_12_months_{m}",
            "clinic_avg_monthly_{m}",
            "final_monthly_opportunity{m.suffix}",
        ),
        *expand_measure_columns("ly_monthly_{m}", "total_ly_{m}"),
        *ACTION_HISTORY_COLUMNS,
    )


def monthly_recommendations(plan: FieldPlan) -> DataFrame:
    return plan.recommendations.selectExpr(
        CLINIC_ID,
        CLINIC_NAME,
        TERRITORY,
        TIER,
        *PEER_GROUP_KEYS,
        "has_sample",
        "just_visited_flag",
        "visit_score",
        "sample_score",
        *allocation.POOL_FLAGS,
        *expand_measure_columns("clinic_total_opportunity{m.suffix}"),
        *ITEM_KEYS,
        "opp_next_month AS disease_opportunity",
        "final_monthly_opportunity_volume AS disease_opportunity_volume",
        *expand_measure_columns(
            "new_expected_12_months_{m} AS disease_expected_12m_{m}"
        ),
        STATUS,
        "is_education_selected",
        "edu_score AS education_score",
        "dc_share_pct",
        "action",
        "dc_edu_flag",
        "dc_sample_flag",
        "dc_opportunity_classification",
        "clinic_disease_rank",
        "territory_disease_rank",
        "total_clinics_with_actions",
        "total_clinics_with_samples",
    )


def recommendation_analysis(plan: FieldPlan) -> DataFrame:
    return report.build_recommendation_report(plan.recommendations, plan.settings)


_BUILDERS_WITH_KEYS = [
    (clinic_clusters, [CLINIC_ID]),
    (next_step, [CLINIC_ID]),
    (clinic_distributions, [*SERIES_KEYS, "month_number"]),
    (cluster_distributions, [*PEER_GROUP_KEYS, *ITEM_KEYS, "month_number"]),
    (clinic_opportunity, SERIES_KEYS),
    (forecast_opportunity, [*SERIES_KEYS, "forecast_month"]),
    (final_opportunity, [*SERIES_KEYS, "forecast_month"]),
    (monthly_recommendations, SERIES_KEYS),
    (recommendation_analysis, ["clinic_id", *ITEM_KEYS]),
]

TABLES: dict[str, Callable[[FieldPlan], DataFrame]] = {
    builder.__name__: builder for builder, _ in _BUILDERS_WITH_KEYS
}
KEYS = {builder.__name__: key_columns for builder, key_columns in _BUILDERS_WITH_KEYS}
