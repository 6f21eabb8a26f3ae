"""Estimate each clinic's sales uplift from an education or sample action.

Each clinic-month with enough history is an observation. The outcome is the change in sales from the
previous quarter to the next, normalised by clinic size so that the largest account does not dominate.
Small clinics are down-weighted because their quarterly sales are noisy. A single ridge regression fits
the outcome on size, momentum, seasonality and other contacts, plus the two actions and their interactions
with size and momentum. Reps choose which clinics to train, so the estimates are causal only to the extent
that these controls account for selection bias. Standard errors come from a jackknife clustered by clinic,
since a clinic's quarters overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from peerlift.columns import ACTION_COUNTS, CLINIC_ID, MONTH, TERRITORY
from peerlift.functions.frames import aggregate, derive_columns, collect_aggregates
from peerlift.functions.literals import literal
from peerlift.functions.numbers import descending_sort_key
from peerlift.insights.history import (
    monthly_action_flags,
    clinic_sales_by_month,
    sum_sales_at_offsets,
)
from peerlift.operators.allocation import sample_wait_days_expr
from peerlift.operators.scoring import add_action_recency, contact_policy
from peerlift.operators.windows import choose_window_strategy_by_size
from peerlift.settings import Settings
from peerlift.sources.scratch import materialize

ACTIONS = ("education", "sample")

# Effect modifiers and their prior scales. Estimates shrink towards 0 accordingly, so noise from a few
# clinics cannot make a whole segment look responsive.
_EFFECT_MODIFIERS = {"1": 0.1, "log_size": 0.01, "momentum": 0.01}

# In dollars per quarter: the minimum size used to normalise changes, and the size of a typical clinic.
_SMALLEST_SIZE, _MIDDLING_SIZE = 100, 3000

# Quarterly changes are clipped to this multiple of the clinic's size.
_MAX_CHANGE = 3

_FOLDS, _CLEAR_ERRORS = 32, 2


def _with_size_and_momentum(clinic_months: DataFrame) -> DataFrame:
    """Add the clinic's size and momentum, computed from the two quarters before each month."""
    return derive_columns(
        clinic_months,
        last_quarter=f"double({sum_sales_at_offsets(range(-3, 0))})",
        quarter_before=f"double({sum_sales_at_offsets(range(-6, -3))})",
        size=f"greatest((abs(last_quarter) + abs(quarter_before)) / 2, {_SMALLEST_SIZE})",
        log_size=f"least(ln(size / {_MIDDLING_SIZE}), ln({_MIDDLING_SIZE} / {_SMALLEST_SIZE}))",
        momentum="(last_quarter - quarter_before) / size",
    )


@dataclass(frozen=True)
class _EffectEstimate:
    """An action's coefficient for each effect modifier, and the covariance matrix of those coefficients."""

    weights: np.ndarray
    covariance: np.ndarray

    @property
    def sql(self) -> str:
        """Comma-separated SQL expressions for the effect at a clinic and its standard error."""
        effect_expr = " + ".join(
            f"{weight:.12f}D * {name}"
            for weight, name in zip(self.weights, _EFFECT_MODIFIERS, strict=True)
        )
        cov_terms = zip(
            self.covariance.ravel(), product(_EFFECT_MODIFIERS, repeat=2), strict=True
        )
        return f"{effect_expr}, sqrt(abs({' + '.join(f'{cov:.15f}D * {left} * {right}' for cov, (left, right) in cov_terms)}))"


def _fit_effects(observations: DataFrame) -> dict[str, _EffectEstimate]:
    """Fit the ridge regression from per-fold weighted cross products, refitting without each fold for the jackknife."""
    treatment_terms = [
        f"int(had_{action}) * {name} * {scale}D"
        for action in ACTIONS
        for name, scale in _EFFECT_MODIFIERS.items()
    ]
    control_terms = [
        "log_size",
        "log_size * log_size",
        "momentum",
        "abs(momentum)",
        *(f"had_{action}" for action in ACTION_COUNTS if action not in ACTIONS),
        *(f"month({MONTH}) = {month}" for month in range(2, 13)),
        "1",
    ]
    relative_change = (
        f"(double({sum_sales_at_offsets(range(1, 4))}) - last_quarter) / size"
    )
    terms = [
        *treatment_terms,
        *control_terms,
        f"greatest(least({relative_change}, {_MAX_CHANGE}), -{_MAX_CHANGE})",
    ]
    training = observations.selectExpr(
        f"pmod(xxhash64({CLINIC_ID}), {_FOLDS}) AS fold",
        f"size / (size + {_MIDDLING_SIZE}) AS weight",
        f"array({', '.join(f'double({term})' for term in terms)}) AS terms",
    )
    cross_product_sums = ", ".join(
        f"sum(weight * col * terms[{i}])" for i in range(len(terms))
    )
    fold_moments = np.zeros((_FOLDS, len(terms), len(terms)))
    exploded = materialize(training).selectExpr("*", "posexplode(terms)")
    for fold, i, row in aggregate(
        exploded, ["fold", "pos"], row=f"array({cross_product_sums})"
    ).collect():
        fold_moments[fold, i] = row

    # Using the outcome's variance as the ridge penalty gives each coefficient a prior scale of 1.
    total_moments = fold_moments.sum(axis=0)
    penalty = (
        total_moments[-1, -1] / total_moments[-2, -2] if total_moments[-1, -1] else 1.0
    ) * np.eye(len(terms) - 1)

    def solve_ridge(moments: np.ndarray) -> np.ndarray:
        coefficients = np.linalg.solve(moments[:-1, :-1] + penalty, moments[:-1, -1])
        return coefficients[: len(treatment_terms)].reshape(len(ACTIONS), -1) * list(
            _EFFECT_MODIFIERS.values()
        )

    estimate = solve_ridge(total_moments)
    jackknife_estimates = np.array(
        [solve_ridge(total_moments - fold) for fold in fold_moments]
    )
    return {
        action: _EffectEstimate(
            estimate[i], (_FOLDS - 1) * np.cov(jackknife_estimates[:, i].T, bias=True)
        )
        for i, action in enumerate(ACTIONS)
    }


def estimate_action_uplift(
    spine: DataFrame, activity: DataFrame, actions: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate next quarter's incremental sales, with one row per action for each clinic that has a territory.

    ``actions`` is the reps' action record joined with each clinic's peer group. ``uplift_se_pct`` is the standard
    error of ``uplift_pct``. Clinics that are eligible for the action and whose effect is more than two standard
    errors above 0 rank first. ``is_selected`` flags the top-ranked of those, up to the territory's quota: the
    sample cap for samples, and the education rate times its clinic count for education.
    """
    month_bounds = collect_aggregates(
        spine,
        first=f"add_months(min({MONTH}), 6)",
        last=f"add_months(max({MONTH}), -3)",
        coming=f"add_months(max({MONTH}), 1)",
    )
    clinics = materialize(clinic_sales_by_month(spine))
    clinic_months = clinics.selectExpr(
        "*", f"explode(map_keys(sales_by_month)) AS {MONTH}"
    )
    clinic_months = clinic_months.filter(
        f"{MONTH} >= {literal(month_bounds.first)} AND {MONTH} <= {literal(month_bounds.last)}"
    )
    effects = _fit_effects(
        _with_size_and_momentum(clinic_months)
        .join(monthly_action_flags(activity), [CLINIC_ID, MONTH], "left")
        .fillna(False)
    )

    current_features = _with_size_and_momentum(
        derive_columns(clinics, {MONTH: f"date({literal(month_bounds.coming)})"})
    )
    assigned_clinics = contact_policy(
        add_action_recency(actions.filter(f"{TERRITORY} IS NOT NULL"), settings),
        settings,
    )
    stack_args = ", ".join(
        f"'{action}', {effect.sql}" for action, effect in effects.items()
    )
    clinic_actions = derive_columns(
        current_features.join(assigned_clinics, CLINIC_ID).selectExpr(
            CLINIC_ID,
            TERRITORY,
            "last_quarter",
            "size",
            f"days_since_sample >= {sample_wait_days_expr(settings)} AS is_due_sample",
            f"stack({len(ACTIONS)}, {stack_args}) AS (action_kind, uplift, error)",
        ),
        uplift_sales="uplift * size",
        is_eligible="action_kind <> 'sample' OR is_due_sample",
    )
    windows = choose_window_strategy_by_size(spine.sparkSession, clinics.count())
    partition_by = [TERRITORY, "action_kind"]
    clinic_actions = windows.totals(
        clinic_actions, partition_by, {"clinics": "count(*)"}
    )
    is_candidate = f"is_eligible AND uplift > {_CLEAR_ERRORS} * error"
    order_by = [f"NOT ({is_candidate})", descending_sort_key("uplift_sales"), CLINIC_ID]
    clinic_actions = windows.row_number(
        clinic_actions, "uplift_rank", partition_by, order_by
    )
    quota = f"IF(action_kind = 'sample', {settings.sample_cap}, ceil(clinics * {settings.education_rate}BD))"
    return clinic_actions.selectExpr(
        CLINIC_ID,
        TERRITORY,
        "action_kind",
        "last_quarter AS last_quarter_sales",
        "100 * uplift AS uplift_pct",
        "100 * error AS uplift_se_pct",
        "uplift_sales",
        "is_eligible",
        "uplift_rank",
        f"{is_candidate} AND uplift_rank <= {quota} AS is_selected",
    )
