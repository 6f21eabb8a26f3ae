"""Distribute each series' annual opportunity across the forecast months.

Series are exploded into months only after all joins on clinic or series, so the twelvefold larger
result is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from peerlift.columns import (
    ITEM_KEYS,
    NEVER_BOUGHT,
    PEER_GROUP_KEYS,
    STATUS,
    Measure,
    per_measure,
)
from peerlift.functions.frames import derive_columns
from peerlift.functions.literals import literal, literals
from peerlift.functions.numbers import snap_to_zero, positive_part, safe_divide
from peerlift.functions.statuses import is_lost
from peerlift.settings import Settings

HORIZON = tuple(range(1, 13))


def annual_targets(opportunity: DataFrame) -> DataFrame:
    """Add the coming year's expected amount and opportunity, and last year's total. Nulls are filled with 0."""

    def target_exprs(m: Measure) -> dict[str, str]:
        avg_col = f"clinic_avg_monthly_{m}"
        opportunity_col = f"opportunity{m.suffix}"
        sized_exprs = {
            f"new_expected_12_months_{m}": snap_to_zero(
                f"12 * ({opportunity_col} + {avg_col})"
            ),
            f"new_expected_12_months_opportunity{m.suffix}": snap_to_zero(
                f"12 * {opportunity_col}"
            ),
            avg_col: avg_col,
        }
        zero_filled = {
            name: f"coalesce(IF(is_sized, {sql}, NULL), 0D)"
            for name, sql in sized_exprs.items()
        }
        return zero_filled | {f"total_ly_{m}": f"coalesce(double(trailing_{m}), 0D)"}

    return derive_columns(opportunity, per_measure(target_exprs))


def build_forecast_scaffold(
    series: DataFrame, as_of: date, months_ahead: Sequence[int] = HORIZON
) -> DataFrame:
    """Explode each series into one row per offset in ``months_ahead``, relative to ``as_of``."""
    return derive_columns(
        series.selectExpr(
            "*", f"explode(array({literals(months_ahead)})) AS months_ahead"
        ),
        forecast_month=f"add_months({literal(as_of)}, months_ahead)",
        month_number="month(forecast_month)",
    )


def add_forecast_inputs(scaffold: DataFrame, peer_seasonality: DataFrame) -> DataFrame:
    """Add each month's peer and clinic seasonal shares and prior-year amount, defaulting to 0 when missing."""

    def input_exprs(m: Measure) -> dict[str, str]:
        return {
            f"cluster_{m}_distribution_monthly": f"coalesce(cluster_{m}_distribution_monthly, 0D)",
            f"clinic_{m}_distribution_monthly": f"coalesce({safe_divide(f'season.buying_{m}', f'buying_{m}')}, 0D)",
            f"ly_exact_{m}": f"season.trailing_{m}",
            f"ly_monthly_{m}": f"coalesce(double(season.trailing_{m}), 0D)",
        }

    monthly = derive_columns(
        scaffold, season="try_element_at(seasons, month_number)"
    ).drop("seasons")
    monthly = monthly.join(
        peer_seasonality, [*PEER_GROUP_KEYS, *ITEM_KEYS, "month_number"], "left"
    )
    return derive_columns(monthly, per_measure(input_exprs)).drop("season")


def forecast_opportunity(inputs: DataFrame, settings: Settings) -> DataFrame:
    """Add the monthly opportunity, floored at 0.

    Lost series use one twelfth of the annual target minus the same month's prior-year amount. Never-bought
    series follow peer seasonality. All others use a weighted blend of peer and clinic seasonality.
    """
    weight = settings.peer_season_weight

    def forecast_exprs(m: Measure) -> dict[str, str]:
        annual_col = f"new_expected_12_months_opportunity{m.suffix}"
        peer_col = f"cluster_{m}_distribution_monthly"
        clinic_col = f"clinic_{m}_distribution_monthly"
        share = f"IF({STATUS} = '{NEVER_BOUGHT}', {peer_col}, {weight} * {peer_col} + (1 - {weight}) * {clinic_col})"
        monthly_expr = f"IF({is_lost()}, new_expected_12_months_{m} / 12 - ly_monthly_{m}, {annual_col} * {share})"
        return {f"final_monthly_opportunity{m.suffix}": positive_part(monthly_expr)}

    return derive_columns(inputs, per_measure(forecast_exprs))
