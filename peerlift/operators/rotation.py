"""Plan a 12-month sample rotation in which each selected clinic enters a cooldown period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from peerlift.columns import CLINIC_ID, TERRITORY
from peerlift.functions.frames import aggregate, derive_columns
from peerlift.functions.literals import literal
from peerlift.functions.numbers import descending_sort_key, stable_sum
from peerlift.operators.allocation import sample_wait_days_expr
from peerlift.operators.forecast import HORIZON
from peerlift.operators.scoring import contact_policy, days_since_expr
from peerlift.operators.windows import WindowStrategy, over
from peerlift.settings import Settings


def plan_sample_rotation(
    forecast: DataFrame, settings: Settings, windows: WindowStrategy
) -> DataFrame:
    """Return one row per month and selected clinic, based on the 12-month forecast.

    Each month depends on earlier selections, but a territory selects at most ``(n - 1) * cap`` clinics
    before month n. Its selections for month n are therefore among its top ``n * cap`` eligible clinics,
    so the plan can be computed exactly from those shortlists regardless of territory size.
    """
    cap = settings.sample_cap
    shortlists = aggregate(
        _rank_candidates(forecast, settings, windows).filter(
            f"standing <= round_no * {cap}"
        ),
        [TERRITORY],
        shortlist=f"""sort_array(collect_list(
            struct(round_no, standing, plan_date, {CLINIC_ID}, month_opportunity, wait_days)))""",
    )
    in_cooldown = f"exists(chosen, p -> p.{CLINIC_ID} = c.{CLINIC_ID} AND datediff(c.plan_date, p.plan_date) < c.wait_days)"
    plan_expr = f"""aggregate(sequence(1, {len(HORIZON)}), slice(shortlist, 1, 0), (chosen, n) ->
                   concat(chosen, slice(filter(shortlist, c -> c.round_no = n AND NOT {in_cooldown}), 1, {cap})))"""
    return shortlists.selectExpr(TERRITORY, f"inline({plan_expr})").selectExpr(
        "round_no",
        "plan_date",
        CLINIC_ID,
        TERRITORY,
        "month_opportunity",
        f"bigint(row_number() {over([TERRITORY, 'round_no'], ['standing'])}) AS sample_rank",
    )


def _rank_candidates(
    forecast: DataFrame, settings: Settings, windows: WindowStrategy
) -> DataFrame:
    """Rank clinics by opportunity per territory and month, excluding those in cooldown from a pre-plan sample."""
    clinic_months = aggregate(
        contact_policy(forecast.filter(f"{TERRITORY} IS NOT NULL"), settings),
        [CLINIC_ID, TERRITORY, "last_sample", "sample_freq_months", "months_ahead"],
        month_opportunity=stable_sum("final_monthly_opportunity"),
    )
    eligible = derive_columns(
        clinic_months,
        round_no="months_ahead",
        plan_date=f"add_months({literal(settings.run_date)}, months_ahead - 1)",
        wait_days=f"int(ceil({sample_wait_days_expr(settings)}))",
    ).filter(f"{days_since_expr('last_sample', 'plan_date', settings)} >= wait_days")
    sort_keys = [descending_sort_key("month_opportunity"), CLINIC_ID]
    return windows.row_number(
        windows.colocate(eligible, [TERRITORY]),
        "standing",
        [TERRITORY, "round_no"],
        sort_keys,
    )
