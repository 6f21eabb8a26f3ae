"""Score each clinic and item for the scored month."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from peerlift.columns import STATUS, TERRITORY
from peerlift.functions.frames import derive_columns
from peerlift.functions.literals import literal, map_values, case_when
from peerlift.functions.numbers import round_score, snap_to_zero, safe_divide
from peerlift.operators.windows import WindowStrategy
from peerlift.settings import SIZES, ContactRule, Settings

DAYS_PER_MONTH = 30

# Series are ranked within their territory and tier group.
SCORE_GROUP = [TERRITORY, "tier_group"]

# Maps each percentile rank column to the feature it ranks.
PERCENTILE_FEATURES = {
    "pct_opportunity": "expected_6m",
    "pct_growth": "growth_pct",
    "pct_trend": "trend_pct",
    "pct_new": "pct_new_prod",
}


def days_since_expr(last_date: str, reference_date: str, settings: Settings) -> str:
    return (
        f"coalesce(datediff({reference_date}, {last_date}), {settings.days_if_never})"
    )


def add_action_recency(clinics: DataFrame, settings: Settings) -> DataFrame:
    """Add the time elapsed since the last visit, education and sample, as of the run date."""
    run_date = literal(settings.run_date)
    day_exprs = {
        f"days_since_{action}": days_since_expr(f"last_{action}", run_date, settings)
        for action in ("visit", "education", "sample")
    }
    month_exprs = {
        f"months_since_{action}": f"days_since_{action} / {DAYS_PER_MONTH}"
        for action in ("education", "sample")
    }
    return derive_columns(clinics, day_exprs | month_exprs)


def contact_policy(clinics: DataFrame, settings: Settings) -> DataFrame:
    """Add the contact weights and frequencies configured for each tier group and size class."""
    rules = settings.contact_rules

    def weight_expr(
        get_weights: Callable[[ContactRule], tuple[int, ...]], default: int
    ) -> str:
        weights_by_tier = {
            rule.tier_group: map_values(
                "cluster", dict(zip(SIZES, get_weights(rule), strict=True))
            )
            for rule in rules
        }
        return f"coalesce({case_when('tier_group', weights_by_tier)}, {default})"

    def frequency_expr(get_frequency: Callable[[ContactRule], int]) -> str:
        return map_values(
            "tier_group",
            {rule.tier_group: get_frequency(rule) for rule in rules},
            otherwise=literal(get_frequency(rules[-1])),
        )

    return derive_columns(
        clinics,
        talk_weight=weight_expr(lambda rule: rule.talk_weights, default=0),
        visit_weight=weight_expr(lambda rule: rule.visit_weights, default=1),
        visit_freq_days=frequency_expr(lambda rule: rule.visit_every_days),
        education_freq_months=literal(settings.education_every_months),
        sample_freq_months=frequency_expr(lambda rule: rule.sample_every_months),
    )


def score_features(scored_month: DataFrame) -> DataFrame:
    """Add the four scoring features. Growth and trend are percentage changes from the same month a year earlier."""

    def yoy_change_expr(monthly_sales: str) -> str:
        pct_change = safe_divide(
            f"100 * ({monthly_sales} - ly_monthly_sales)", "ly_monthly_sales"
        )
        return f"IF(ly_monthly_sales > 0, {snap_to_zero(pct_change)}, 0D)"

    return derive_columns(
        scored_month,
        opp_next_month="final_monthly_opportunity",
        expected_6m="new_expected_12_months_sales / 2",
        growth_pct=yoy_change_expr("new_expected_12_months_sales / 12"),
        trend_pct=yoy_change_expr("clinic_avg_monthly_sales"),
        pct_new_prod=f"IF({STATUS} ILIKE 'new', 100D, 0D)",
    )


def base_score(percentile_ranks: DataFrame) -> DataFrame:
    """Scale the four percentile ranks from 0-1 to 0-100 and add their mean as ``base_score``."""
    scaled_ranks = derive_columns(
        percentile_ranks, {name: f"100 * {name}" for name in PERCENTILE_FEATURES}
    )
    return derive_columns(
        scaled_ranks,
        base_score=f"({' + '.join(PERCENTILE_FEATURES)}) / {len(PERCENTILE_FEATURES)}",
    )


def percentile_score(features: DataFrame, windows: WindowStrategy) -> DataFrame:
    """Add each feature's percentile rank within its group, in (0, 100]. Ties share the higher rank."""
    feature_exprs = {
        name: round_score(feature) for name, feature in PERCENTILE_FEATURES.items()
    }
    return base_score(
        windows.cume_dist(
            windows.colocate(features, [TERRITORY]), SCORE_GROUP, feature_exprs
        )
    )


def add_education_score(
    scored: DataFrame, settings: Settings, windows: WindowStrategy
) -> DataFrame:
    """Add ``edu_score``: 100 for the territory's top series, and 0 for any below the score or sales minimum.

    The raw score increases with the base score, how overdue a training is, and the cube root
    of the opportunity. The cube root keeps opportunity size from dominating the other factors.
    """
    overdue_ratio = f"greatest(days_since_education / (education_freq_months * {DAYS_PER_MONTH}) - 1, 0D)"
    scored = derive_columns(
        scored,
        anxiety_bonus=f"least({settings.overdue_bonus_points} * {overdue_ratio}, double({settings.overdue_bonus_cap}))",
        edu_score_raw="(base_score + anxiety_bonus) * cbrt(opp_next_month)",
    )
    meets_thresholds = (
        f"{round_score('scaled')} >= {settings.min_education_score} "
        f"AND {round_score('expected_6m')} >= {settings.min_education_sales_6m}"
    )
    return derive_columns(
        windows.totals(scored, [TERRITORY], {"best_raw": "max(edu_score_raw)"}),
        scaled=f"IF(best_raw > 0, {safe_divide('edu_score_raw', 'best_raw')} * 100, 0D)",
        edu_score=f"IF({meets_thresholds}, scaled, 0D)",
    ).drop("best_raw", "scaled")


def item_visit_score_expr(settings: Settings) -> str:
    """Return SQL for a series' visit score: opportunity weighted by growth and by how overdue the visit is."""
    growth_factor = (
        f"greatest(1 + growth_pct / 100, double({settings.min_growth_factor}))"
    )
    return (
        f"opp_next_month * {growth_factor} * pow(days_since_visit / visit_freq_days, 2)"
    )
