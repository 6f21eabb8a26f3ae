"""Retrospective analyses: opportunity backtesting and plan adherence."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from peerlift.columns import CLINIC_ID, MONTH, SALES, SERIES_KEYS
from peerlift.functions.frames import aggregate, derive_columns
from peerlift.functions.months import in_month_range, in_trailing_year
from peerlift.functions.numbers import ZERO_MONEY, percent, stable_sum
from peerlift.functions.statuses import status_group
from peerlift.operators import series
from peerlift.quality.profiles import IS_EDUCATION, REP, RUN

_PLAN_KEYS = [RUN, "scheduled_month"]


def opportunity_backtest(
    targets: DataFrame, spine: DataFrame, cutoff: date
) -> DataFrame:
    """Compare the ``targets`` computed at ``cutoff`` with actual sales over the next twelve months.

    Returns one row per tier group, status group and ``has_opportunity`` flag. The targets add value where
    ``target_error`` is below ``no_change_error``, the error of a naive forecast that repeats the prior year.
    """
    periods = {
        "before": in_trailing_year(cutoff),
        "after": in_month_range(cutoff, 1, 12),
    }
    aggs = (
        series.period_sums_agg(name, condition, [SALES])
        for name, condition in periods.items()
    )
    outcomes = derive_columns(
        targets.join(
            series.build_series_profile(spine.filter(f"{SALES.source} <> 0"), *aggs),
            SERIES_KEYS,
            "left",
        ),
        tier_group="coalesce(tier_group, 'Unassigned')",
        status_group=status_group(),
        has_opportunity="new_expected_12_months_opportunity > 0",
        prior=f"coalesce(before_sales, {ZERO_MONEY})",
        actual=f"coalesce(after_sales, {ZERO_MONEY})",
    )
    return aggregate(
        outcomes,
        ["tier_group", "status_group", "has_opportunity"],
        series_count="count(*)",
        grown_series="count_if(actual > prior)",
        prior_sales="sum(prior)",
        actual_sales="sum(actual)",
        expected_sales=stable_sum("new_expected_12_months_sales"),
        opportunity=stable_sum("new_expected_12_months_opportunity"),
        target_error=stable_sum("abs(new_expected_12_months_sales - actual)"),
        no_change_error="sum(abs(prior - actual))",
    )


def plan_adherence(reports: DataFrame, activity: DataFrame) -> DataFrame:
    """Compare recommended actions with those delivered in the scheduled month, per plan, rep and action type."""
    planned = aggregate(
        reports.withColumnRenamed("clinic_id", CLINIC_ID),
        [*_PLAN_KEYS, CLINIC_ID],
        {REP: f"coalesce(max({REP}), 'Unassigned')"},
        wants_sample="bool_or(has_sample)",
        wants_education=f"bool_or({IS_EDUCATION})",
    )
    delivered = aggregate(
        activity.filter("num_samples > 0 OR num_educations > 0").withColumnRenamed(
            MONTH, "scheduled_month"
        ),
        [CLINIC_ID, "scheduled_month"],
        got_sample="bool_or(num_samples > 0)",
        got_education="bool_or(num_educations > 0)",
    )
    stack_args = ", ".join(
        f"'{kind}', wants_{kind} IS TRUE, got_{kind} IS TRUE"
        for kind in ("sample", "education")
    )
    return aggregate(
        planned.join(delivered, [CLINIC_ID, "scheduled_month"], "left").selectExpr(
            *_PLAN_KEYS,
            REP,
            f"stack(2, {stack_args}) AS (action_kind, is_recommended, is_delivered)",
        ),
        [*_PLAN_KEYS, REP, "action_kind"],
        clinics="count(*)",
        recommended_clinics="count_if(is_recommended)",
        followed_clinics="count_if(is_recommended AND is_delivered)",
        off_plan_clinics="count_if(is_delivered AND NOT is_recommended)",
        adherence_pct=percent("followed_clinics", "recommended_clinics"),
    )
