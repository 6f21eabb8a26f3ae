"""One-month-ahead sales forecasting for intermittent demand.

A series' typical order is the recency-weighted mean of its purchases, multiplied by the item's
prior-year seasonal index. The forecast scales that order by a factor learned per demand pattern: the
weighted median of past actual-to-typical ratios, which minimises absolute error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from peerlift.columns import ITEM_KEYS, SERIES_KEYS
from peerlift.functions.frames import aggregate, derive_columns
from peerlift.functions.months import add_months, months_between
from peerlift.functions.numbers import ZERO_MONEY, safe_divide
from peerlift.learning.features import series_history
from peerlift.operators.series import get_distinct_months
from peerlift.sources.scratch import materialize, materialize_lookup

_MONTHS_PER_YEAR = 12
_DECAY_WEIGHTS = [0.85**lag for lag in range(_MONTHS_PER_YEAR)]

# Actual-to-typical ratios are capped at this value and rounded to hundredths to bound the median's memory use.
_MAX_OUTCOME = 5


def _with_demand_pattern(df: DataFrame) -> DataFrame:
    """Add the ``typical`` order size and demand ``pattern``, using the available history in the year before ``back``."""

    def weighted_sum(template: str) -> str:
        terms = (
            template.format(month=f"back + {lag + 1}")
            for lag in range(_MONTHS_PER_YEAR)
        )
        return " + ".join(
            f"{weight}D * coalesce({term}, 0)"
            for weight, term in zip(_DECAY_WEIGHTS, terms, strict=True)
        )

    seasonal_index = safe_divide(
        f"get(item_recent, back + {_MONTHS_PER_YEAR}) * {sum(_DECAY_WEIGHTS)}D",
        weighted_sum("get(item_recent, {month})"),
    )
    prior_six_months = "slice(recent, back + 2, 6)"
    is_steady = f"array_max({prior_six_months}) < 2 * array_min({prior_six_months})"
    return derive_columns(
        df,
        purchases=weighted_sum("signum(get(recent, {month}))"),
        chances=weighted_sum("int({month} < size(recent))"),
        season=f"greatest(least(coalesce({seasonal_index}, 1D), 2D), 0.5D)",
        typical=f"coalesce({safe_divide(weighted_sum('get(recent, {month})'), 'purchases')}, 0D) * season",
        pattern=f"4 * int(10 * try_divide(purchases, chances)) + 2 * int(get(recent, back + 1) > 0) + int({is_steady})",
    )


def next_month_sales(spine: DataFrame, hold_out: int = 1) -> DataFrame:
    """Return predicted, actual and prior-year sales for the month after the cutoff, ``hold_out`` months back.

    The model trains on every earlier month except the first, which has no prior history. With
    ``hold_out=0`` it forecasts the upcoming month, which has no actual sales yet.
    """
    months = get_distinct_months(spine)
    target_month = add_months(months[-1], 1 - hold_out)
    max_offset = max(months_between(months[0], target_month), 0)
    history = materialize(
        series_history(spine, months[0], target_month).selectExpr(
            *SERIES_KEYS,
            "exact[0] AS actual_sales",
            f"coalesce(get(exact, {_MONTHS_PER_YEAR}), {ZERO_MONEY}) AS prior_year_sales",
            "recent",
            f"array_contains(slice(listed, 2, {_MONTHS_PER_YEAR}), true) AS in_history",
        )
    )
    monthly_sums = ", ".join(
        f"sum(recent[{offset}])" for offset in range(max_offset + 1)
    )
    enriched = history.join(
        materialize_lookup(
            aggregate(history, ITEM_KEYS, item_recent=f"array({monthly_sums})")
        ),
        ITEM_KEYS,
        "left",
    )

    series_months = derive_columns(
        enriched.filter("array_max(recent) > 0"),
        back=f"explode(sequence(0, {max_offset}))",
    )
    training = _with_demand_pattern(
        series_months.filter(f"back > 0 AND back < {max_offset}")
    )
    outcome_expr = f"rint(100 * least({safe_divide('recent[back]', 'typical')}, {_MAX_OUTCOME})) / 100"
    outcomes = aggregate(
        derive_columns(training, outcome=outcome_expr),
        ["pattern", "outcome"],
        weight="sum(ceil(typical))",
    )
    # Safe to broadcast: there are at most 44 patterns.
    pattern_factors = broadcast(
        aggregate(outcomes, ["pattern"], share="percentile(outcome, 0.5, weight)")
    )

    forecast_inputs = _with_demand_pattern(
        derive_columns(enriched.filter("in_history"), back="0")
    ).join(pattern_factors, "pattern", "left")
    return forecast_inputs.selectExpr(
        *SERIES_KEYS,
        "actual_sales",
        "prior_year_sales",
        "coalesce(typical * share, recent[1]) AS predicted_sales",
    )
