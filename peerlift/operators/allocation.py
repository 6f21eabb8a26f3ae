"""Allocate each territory's education and sample quotas, then rank and label the results.

Every sort order ends with the clinic or series key, so ties are broken deterministically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerlift.columns import (
    CLINIC_ID,
    ITEM_KEYS,
    PEER_GROUP_KEYS,
    SERIES_KEYS,
    STATUS,
    TERRITORY,
)
from peerlift.functions.frames import aggregate, derive_columns
from peerlift.functions.numbers import descending_sort_key, compare_share, stable_sum
from peerlift.operators.scoring import DAYS_PER_MONTH, item_visit_score_expr
from peerlift.operators.windows import WindowStrategy, over
from peerlift.settings import Settings

POOL_FLAGS = ["in_sample_pool_recently", "in_education_pool_recently"]

# Clinic-level columns of the scored series, constant within each clinic.
CLINIC_ATTRIBUTES = [
    TERRITORY,
    *PEER_GROUP_KEYS,
    "days_since_visit",
    "days_since_sample",
    "visit_freq_days",
    "sample_freq_months",
]

# Labels shown to sales reps. %s is the contact type; the mix of hyphens and em dashes is deliberate.
LABELS = {
    "dominant": "Maintain — Dominant Category",
    "saturated": "Maintain — Established Category, No Opportunity",
    "established": "%s - Growth Opportunity — Established Category",
    "nothing": "Talk — No Opportunity",
    "emerging": "%s - Growth Opportunity — Emerging Category",
    "marginal": "%s - Low Penetration Opportunity",
    "unestablished": "%s - New Category Opportunity — Not Yet Established",
    "introduction": "Talk - New Category Opportunity - Introduction",
}


def allocate_education(
    scored: DataFrame, settings: Settings, windows: WindowStrategy
) -> DataFrame:
    """Select each territory's highest-scoring series for education.

    The quota is a fraction of the clinics with a candidate series, rounded up using decimal arithmetic.
    Slots are allocated per series, so one clinic can receive several.
    """
    is_candidate = "edu_score > 0"
    scored = windows.count_distinct(
        scored,
        "candidate_clinics",
        [TERRITORY],
        f"IF({is_candidate}, {CLINIC_ID}, NULL)",
    )
    scored = windows.row_number(
        scored,
        "edu_rank",
        [TERRITORY],
        [descending_sort_key("edu_score"), *SERIES_KEYS],
        is_candidate,
    )
    return derive_columns(
        scored,
        edu_target=f"bigint(ceil(candidate_clinics * {settings.education_rate}BD))",
        is_education_selected="(edu_rank <= edu_target) IS TRUE",
    ).drop("candidate_clinics")


def aggregate_by_clinic(features: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per clinic, with its total opportunity and highest item visit score."""
    return aggregate(
        features,
        [CLINIC_ID, *CLINIC_ATTRIBUTES],
        clinic_total_opportunity=stable_sum("opp_next_month"),
        clinic_total_opportunity_volume=stable_sum("final_monthly_opportunity_volume"),
        visit_score=f"max({item_visit_score_expr(settings)})",
    )


def aggregate_pool_flags(prior_pool: DataFrame) -> DataFrame:
    """Return one row per clinic, with each flag set to 1 if it is non-zero in any of the clinic's rows."""
    return aggregate(
        prior_pool,
        [CLINIC_ID],
        {flag: f"max(IF({flag} <> 0, 1D, 0D))" for flag in POOL_FLAGS},
    )


def with_prior_pool(clinics: DataFrame, prior_pool: DataFrame | None) -> DataFrame:
    """Flag recently selected clinics. All flags are 0 if there is no prior pool."""
    if prior_pool is None:
        return derive_columns(clinics, dict.fromkeys(POOL_FLAGS, "0D"))
    return clinics.join(aggregate_pool_flags(prior_pool), CLINIC_ID, "left").fillna(
        0.0, POOL_FLAGS
    )


def sample_wait_days_expr(settings: Settings) -> str:
    """Return SQL for the minimum number of days between a clinic's samples, using exact arithmetic."""
    return f"({settings.due_after}BD * sample_freq_months * {DAYS_PER_MONTH})"


def add_action_eligibility(clinics: DataFrame, settings: Settings) -> DataFrame:
    """Flag whether each clinic was recently visited, is due a visit, and is eligible for a sample."""
    return derive_columns(
        clinics,
        just_visited_flag=f"int(days_since_visit < {settings.just_visited_days})",
        visit_urgency="days_since_visit / visit_freq_days",
        visit_eligible=f"int(days_since_visit >= {settings.due_after}BD * visit_freq_days)",
        sample_eligible=f"int(days_since_sample >= {sample_wait_days_expr(settings)} AND in_sample_pool_recently = 0)",
        sample_score="IF(sample_eligible = 1, clinic_total_opportunity / 6, NULL)",
    )


def allocate_samples(
    clinics: DataFrame, settings: Settings, windows: WindowStrategy
) -> DataFrame:
    """Allocate each territory's samples to the eligible clinics with the highest opportunity, even if it is 0."""
    order_by = [descending_sort_key("clinic_total_opportunity"), CLINIC_ID]
    ranked = windows.row_number(
        clinics, "sample_rank", [TERRITORY], order_by, "sample_eligible = 1"
    )
    return derive_columns(
        ranked, has_sample=f"(sample_rank <= {settings.sample_cap}) IS TRUE"
    )


def add_territory_counts(clinics: DataFrame, windows: WindowStrategy) -> DataFrame:
    """Add per-territory counts of all clinics and of clinics receiving a sample."""
    counts = {
        "total_clinics_with_actions": "count(*)",
        "total_clinics_with_samples": "count_if(has_sample)",
    }
    return windows.totals(clinics, [TERRITORY], counts)


def assign_actions(series: DataFrame, clinics: DataFrame) -> DataFrame:
    """Join clinic-level decisions to each series and assign its action."""
    contact_type = """CASE WHEN is_education_selected THEN 'EDUCATION'
                      WHEN just_visited_flag = 1 THEN 'POST-VISIT FOLLOW-UP'
                      ELSE 'FOLLOW-UP' END"""
    return derive_columns(
        series.join(clinics.drop(*CLINIC_ATTRIBUTES), CLINIC_ID),
        action=f"concat({contact_type}, IF(has_sample, ' + SAMPLE', ''))",
        dc_edu_flag="int(is_education_selected)",
        dc_sample_flag="int(has_sample)",
    )


def classify_opportunity(actions: DataFrame, settings: Settings) -> DataFrame:
    """Assign one of twenty labels based on the item's exact sales share, opportunity, status and action."""

    def share_expr(comparison: str, threshold: float) -> str:
        predicate = compare_share(
            "trailing_sales", "clinic_trailing_sales", comparison, threshold
        )
        return f"(clinic_trailing_sales > 0 AND {predicate})"

    is_established = share_expr(">", settings.established_share)
    is_emerging = share_expr(">=", settings.emerging_share)
    no_opportunity = "opp_next_month <= 0"
    is_active = f"{STATUS} ILIKE 'active'"
    ordered_rules = {
        "dominant": share_expr(">", settings.dominant_share),
        "saturated": f"{is_established} AND {no_opportunity}",
        "established": is_established,
        "nothing": no_opportunity,
        "emerging": f"{is_active} AND {is_emerging}",
        "marginal": is_active,
        "unestablished": f"contact <> 'Talk' OR {is_emerging}",
        "introduction": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{LABELS[label]}'"
        for label, condition in ordered_rules.items()
    )
    return derive_columns(
        actions,
        contact="elt(1 + dc_edu_flag + 2 * dc_sample_flag, 'Talk', 'Education', 'Sample', 'Education + Sample')",
        dc_opportunity_classification=f"replace(CASE {when_clauses} END, '%s', contact)",
    ).drop("contact")


def rank_within_clinic(features: DataFrame) -> DataFrame:
    """Rank each clinic's items by descending opportunity."""
    order_by = [descending_sort_key("opp_next_month"), *ITEM_KEYS]
    return derive_columns(
        features,
        clinic_disease_rank=f"bigint(row_number() {over([CLINIC_ID], order_by)})",
    )


def rank_within_territory(features: DataFrame, windows: WindowStrategy) -> DataFrame:
    """Rank clinics by descending opportunity within each territory and item."""
    order_by = [descending_sort_key("opp_next_month"), CLINIC_ID]
    return windows.row_number(
        features, "territory_disease_rank", [TERRITORY, *ITEM_KEYS], order_by
    )
