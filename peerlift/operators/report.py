"""Build the 29-column recommendation report for sales reps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerlift.columns import (
    CLINIC_ID,
    CLINIC_NAME,
    STATUS,
    TERRITORY,
    TERRITORY_CODE,
    TIER,
)
from peerlift.functions.frames import aggregate
from peerlift.functions.literals import literal
from peerlift.settings import Settings
from peerlift.sources.schemas import REPORT

# Values of the report's reason column.
EDUCATION_REASON = (
    "Strategic education priority - High opportunity + Eligible for training"
)
VISIT_REASON = "Tactical visit priority - Urgency-based allocation"


def with_directory(clinics: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the clinic name and territory code, deduplicated with ``max`` to avoid join fan-out."""
    clinic_lookup = aggregate(
        directory,
        [CLINIC_ID],
        {column: f"max({column})" for column in (CLINIC_NAME, TERRITORY_CODE)},
    )
    return clinics.join(clinic_lookup, CLINIC_ID, "left")


def build_recommendation_report(
    recommendations: DataFrame, settings: Settings
) -> DataFrame:
    """Project recommendations onto the report schema."""
    column_exprs = {
        "clinic_id": CLINIC_ID,
        "clinic_name": CLINIC_NAME,
        "scenario_clinic_disease_category": STATUS,
        "top_disease_category_in_clinic_flag": "clinic_disease_rank = 1",
        "clinic_tier": TIER,
        "clinic_cluster": "cluster",
        "opportunity_ranking_within_clinic": "clinic_disease_rank",
        "opportunity_ranking_within_tm": "territory_disease_rank",
        "clinic_territory": TERRITORY_CODE,
        "clinic_sales_rep_or_tm": TERRITORY,
        "action_recommendation": "action",
        "reason": f"IF(is_education_selected, '{EDUCATION_REASON}', '{VISIT_REASON}')",
        "disease_category_share_pct": "dc_share_pct",
        "disease_category_education_flag": "dc_edu_flag",
        "disease_category_sample_flag": "dc_sample_flag",
        "disease_category_opportunity_classification": "dc_opportunity_classification",
        "expected_sales_next_6_months": "new_expected_12_months_sales / 2",
        "expected_volume_next_6_months": "new_expected_12_months_volume / 2",
        "expected_sales_next_12_months": "new_expected_12_months_sales",
        "expected_volume_next_12_months": "new_expected_12_months_volume",
        "monthly_opportunity": "opp_next_month",
        "monthly_opportunity_volume": "final_monthly_opportunity_volume",
        "clinic_total_monthly_opportunity": "clinic_total_opportunity",
        "clinic_total_monthly_opportunity_volume": "clinic_total_opportunity_volume",
        "scheduled_month": literal(settings.run_month),
    }
    return recommendations.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in REPORT.names)
    )
