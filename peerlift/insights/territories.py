"""Territory-level reports on the monthly plan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerlift.columns import (
    CATEGORY,
    CLINIC_ID,
    CLINIC_NAME,
    SERIES_KEYS,
    SPECIES,
    STATUS,
    TERRITORY,
)
from peerlift.functions.frames import aggregate, derive_columns
from peerlift.functions.numbers import descending_sort_key, safe_divide, stable_sum
from peerlift.functions.statuses import is_lost
from peerlift.operators.report import with_directory
from peerlift.operators.scoring import DAYS_PER_MONTH
from peerlift.operators.windows import WindowStrategy
from peerlift.settings import Settings


def territory_scorecard(actions: DataFrame) -> DataFrame:
    """Summarize clinic, sample and training counts and opportunity coverage per territory."""
    filters = {
        "total": "true",
        "covered": "is_education_selected OR has_sample",
        "lost": is_lost(),
    }
    amounts = {
        f"{name}_opportunity": stable_sum(f"IF({condition}, opp_next_month, 0D)")
        for name, condition in filters.items()
    }
    clinics = aggregate(
        actions,
        [TERRITORY, CLINIC_ID, "has_sample"],
        amounts,
        educations="count_if(is_education_selected)",
    )
    counts = {
        "clinics": "count(*)",
        "sampled_clinics": "count_if(has_sample)",
        "education_clinics": "count_if(educations > 0)",
        "education_rows": "sum(educations)",
    }
    territories = aggregate(
        clinics, [TERRITORY], counts | {name: stable_sum(name) for name in amounts}
    )
    return derive_columns(
        territories,
        covered_share=safe_divide("covered_opportunity", "total_opportunity"),
    )


def visit_call_list(
    actions: DataFrame, directory: DataFrame, windows: WindowStrategy
) -> DataFrame:
    """Rank each territory's clinics due a visit by descending visit score, with the top item to discuss."""
    due_clinics = actions.filter("visit_eligible = 1 AND clinic_disease_rank = 1")
    ranked = windows.row_number(
        due_clinics,
        "call_rank",
        [TERRITORY],
        [descending_sort_key("visit_score"), CLINIC_ID],
    )
    lead_columns = [
        f"{CATEGORY} AS lead_category",
        f"{SPECIES} AS lead_species",
        "action AS lead_action",
    ]
    return with_directory(ranked, directory).selectExpr(
        CLINIC_ID,
        CLINIC_NAME,
        TERRITORY,
        "visit_urgency",
        "visit_score",
        "call_rank",
        *lead_columns,
    )


def win_back_list(
    baselines: DataFrame, actions: DataFrame, windows: WindowStrategy
) -> DataFrame:
    """Rank each territory's currently lost series by prior monthly sales."""
    lost_series = baselines.filter(
        f"lost_monthly_sales > 0 AND {is_lost('current_status')}"
    )
    candidates = lost_series.join(
        actions.filter(f"{TERRITORY} IS NOT NULL"), CLINIC_ID
    ).selectExpr(
        *SERIES_KEYS,
        TERRITORY,
        f"current_status AS {STATUS}",
        "lost_start_month",
        "last_purchase_month",
        "lost_monthly_sales",
    )
    return windows.row_number(
        candidates,
        "win_back_rank",
        [TERRITORY],
        [descending_sort_key("lost_monthly_sales"), *SERIES_KEYS],
    )


def territory_workload(clinics: DataFrame, settings: Settings) -> DataFrame:
    """Compute required contacts and backlog per territory. ``clinics`` needs the policy and recency columns."""
    return aggregate(
        clinics.filter(f"{TERRITORY} IS NOT NULL"),
        [TERRITORY],
        clinics="count(*)",
        talk_weight="sum(talk_weight)",
        visit_weight="sum(visit_weight)",
        visits_per_month=stable_sum(f"{DAYS_PER_MONTH} / visit_freq_days"),
        clinics_due=f"count_if(days_since_visit >= {settings.due_after}BD * visit_freq_days)",
        clinics_overdue="count_if(days_since_visit > visit_freq_days)",
    )
