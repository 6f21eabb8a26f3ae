"""Standalone queries for each scoring and allocation step, reading the source tables in ``data_dir``.

Use them to trace why a clinic was assigned an action without running the downstream steps.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from peerlift.columns import (
    CLINIC_ID,
    CLINIC_NAME,
    PEER_GROUP_KEYS,
    SERIES_KEYS,
    TERRITORY,
)
from peerlift.operators import allocation, report, rotation, scoring, sketches
from peerlift.operators.forecast import HORIZON
from peerlift.operators.windows import choose_window_strategy_by_size
from peerlift.plans.field_plan import FieldPlan
from peerlift.plans.outlook import Facts, Outlook
from peerlift.plans.tables import expand_measure_columns
from peerlift.settings import DEFAULT_SETTINGS, Settings
from peerlift.sources.tables import Sources

_PERCENTILE_COLUMNS = [
    *SERIES_KEYS,
    *scoring.SCORE_GROUP,
    *scoring.PERCENTILE_FEATURES,
    "base_score",
]
_SAMPLE_ALLOCATION_COLUMNS = ["sample_score", "sample_rank", "has_sample"]
_RANK_COLUMNS = ["clinic_disease_rank", "territory_disease_rank"]


def action_recency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the time since each clinic's last visit, education session and sample."""
    sources = Sources.parquet(spark, data_dir)
    clinics = (
        sources.spine.select(CLINIC_ID)
        .distinct()
        .join(sources.actions, CLINIC_ID, "left")
    )
    days_since_cols = ["days_since_visit", "days_since_education", "days_since_sample"]
    return scoring.add_action_recency(clinics, settings).selectExpr(
        CLINIC_ID,
        TERRITORY,
        *days_since_cols,
        "months_since_education",
        "months_since_sample",
    )


def contact_policy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each clinic's contact weights and frequencies, based on its tier and size."""
    outlook = Outlook.over(spark, data_dir, settings, Facts.RUN_YEAR)
    clinics = outlook.sources.spine.select(CLINIC_ID).distinct()
    return scoring.contact_policy(
        clinics.join(
            outlook.sized.selectExpr(CLINIC_ID, *PEER_GROUP_KEYS), CLINIC_ID, "left"
        ),
        settings,
    )


def score_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the four scoring features for each series: expected sales, growth, trend and newness."""
    return FieldPlan.over(spark, data_dir, settings).features.selectExpr(
        *SERIES_KEYS,
        *scoring.SCORE_GROUP,
        "opp_next_month",
        *scoring.PERCENTILE_FEATURES.values(),
    )


def percentile_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return percentile ranks of each series' four features within its territory and tier group."""
    plan = FieldPlan.over(spark, data_dir, settings)
    return plan.by_territory(scoring.percentile_score).selectExpr(*_PERCENTILE_COLUMNS)


def approx_percentile_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate ``percentile_score`` to within half a point using quantile sketches."""
    plan = FieldPlan.over(spark, data_dir, settings)
    return sketches.approx_percentile_score(plan.features).selectExpr(
        *_PERCENTILE_COLUMNS
    )


def education_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each series' priority score for an education session."""
    plan = FieldPlan.over(spark, data_dir, settings)
    return plan.by_territory(plan.scores).selectExpr(
        *SERIES_KEYS, TERRITORY, "anxiety_bonus", "edu_score_raw", "edu_score"
    )


def education_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each territory's education quota to its highest-scoring series."""
    plan = FieldPlan.over(spark, data_dir, settings)
    return plan.by_territory(plan.educations).selectExpr(
        *SERIES_KEYS,
        TERRITORY,
        "edu_score",
        "edu_target",
        "edu_rank",
        "is_education_selected",
    )


def visit_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each clinic's visit priority score, based on its top item and how overdue the visit is."""
    clinics = allocation.aggregate_by_clinic(
        FieldPlan.over(spark, data_dir, settings).features, settings
    )
    return clinics.selectExpr(
        CLINIC_ID, "days_since_visit", "visit_freq_days", "visit_score"
    )


def clinic_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per clinic assigned to a territory, with its name, peer group and scored-month opportunity."""
    plan = FieldPlan.over(spark, data_dir, settings)
    return report.with_directory(
        plan.eligibility(plan.features), plan.outlook.sources.directory
    ).selectExpr(
        CLINIC_ID,
        CLINIC_NAME,
        TERRITORY,
        *PEER_GROUP_KEYS,
        *expand_measure_columns("clinic_total_opportunity{m.suffix}"),
    )


def action_eligibility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag whether each clinic was recently visited, is due for a visit and is eligible for a sample."""
    plan = FieldPlan.over(spark, data_dir, settings)
    return plan.eligibility(plan.features).selectExpr(
        CLINIC_ID,
        TERRITORY,
        "just_visited_flag",
        "visit_urgency",
        "visit_eligible",
        "sample_eligible",
        "sample_score",
    )


def sample_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each territory's samples to its eligible clinics with the highest opportunity."""
    plan = FieldPlan.over(spark, data_dir, settings)
    return plan.samples(plan.features).selectExpr(
        CLINIC_ID, TERRITORY, *_SAMPLE_ALLOCATION_COLUMNS
    )


def prior_pool_exclusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate samples as in ``sample_allocation``, excluding clinics that were recently in the sample pool."""
    outlook = Outlook.over(spark, data_dir, settings, Facts.RECOMMENDATIONS)
    plan = FieldPlan(outlook, prior_pool=outlook.sources.prior_pool)
    return plan.samples(plan.features).selectExpr(
        CLINIC_ID,
        TERRITORY,
        *allocation.POOL_FLAGS,
        "sample_eligible",
        *_SAMPLE_ALLOCATION_COLUMNS,
    )


def assign_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the recommended rep action for each series: education, sample or follow-up."""
    actions = FieldPlan.over(spark, data_dir, settings).actions
    return actions.selectExpr(
        *SERIES_KEYS, TERRITORY, "action", "dc_edu_flag", "dc_sample_flag"
    )


def classify_opportunity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each series for reps by its share, opportunity, status and action."""
    actions = FieldPlan.over(spark, data_dir, settings).actions
    return actions.selectExpr(
        *SERIES_KEYS, "dc_share_pct", "dc_opportunity_classification"
    )


def opportunity_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank items within each clinic, and clinics within each territory and item."""
    plan = FieldPlan.over(spark, data_dir, settings)
    ranked = plan.by_territory(allocation.rank_within_territory).filter(
        f"{TERRITORY} IS NOT NULL"
    )
    return ranked.selectExpr(
        *SERIES_KEYS, TERRITORY, "opp_next_month AS disease_opportunity", *_RANK_COLUMNS
    )


def next_month_recommendations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    months_ahead: int = 1,
) -> DataFrame:
    """Return recommendations scored on the upcoming month instead of the twelfth, to reflect its seasonality."""
    return FieldPlan.over(
        spark, data_dir, replace(settings, scored_month=months_ahead)
    ).actions.selectExpr(
        *SERIES_KEYS,
        TERRITORY,
        "opp_next_month AS disease_opportunity",
        "clinic_total_opportunity",
        "has_sample",
        "is_education_selected",
        "action",
        "dc_opportunity_classification",
        *_RANK_COLUMNS,
    )


def sample_rotation_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Plan twelve months of sample allocations, with a cooldown before a selected clinic is eligible again."""
    outlook = Outlook.over(spark, data_dir, settings, Facts.FORECAST)
    forecast = outlook.forecast(FieldPlan(outlook).with_actions(outlook.targets))
    windows = choose_window_strategy_by_size(
        spark, outlook.sizes.clinics * len(HORIZON)
    )
    return rotation.plan_sample_rotation(forecast, settings, windows)
