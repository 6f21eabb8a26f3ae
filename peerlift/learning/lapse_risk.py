"""Predict which items a clinic will stop buying (churn), using logistic regression on recent purchases."""

from __future__ import annotations

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from peerlift.columns import SERIES_KEYS
from peerlift.functions.frames import derive_columns, collect_aggregates
from peerlift.functions.months import months_between
from peerlift.functions.statuses import is_buying, is_lost
from peerlift.learning.features import series_history, with_feature_vector
from peerlift.operators.series import get_distinct_months
from peerlift.sources.scratch import materialize

_LOOKBACK_MONTHS = 12


def _build_examples(history: DataFrame, horizon: int) -> DataFrame:
    """Build labelled examples for the series that were buying ``back`` months ago, with features as of that month.

    Means cover only the available months, so the earliest months of the history are also valid examples.
    """
    lagged_sales = [f"get(recent, back + {lag})" for lag in range(_LOOKBACK_MONTHS)]
    purchase_flags = [f"int({sales} > 0)" for sales in lagged_sales]

    def mean_expr(values: list[str]) -> str:
        total = " + ".join(f"coalesce({value}, 0)" for value in values)
        return f"({total}) / least({len(values)}, size(recent) - back)"

    features = [
        *(
            f"ln(1 + coalesce({sales}, {lagged_sales[0]}))"
            for sales in lagged_sales[:3]
        ),
        *(
            f"ln(1 + {mean_expr(lagged_sales[:n_months])})"
            for n_months in (3, _LOOKBACK_MONTHS)
        ),
        *(
            f"{n_months} * {mean_expr(purchase_flags[:n_months])}"
            for n_months in (1, 2, 6, _LOOKBACK_MONTHS)
        ),
        f"array_position(array({', '.join(f'coalesce({flag}, 1)' for flag in purchase_flags[:6])}, 1), 1)",
        "status = 'New'",
        "status = 'Recover'",
    ]
    labelled = derive_columns(
        history,
        status="get(statuses, back)",
        lapsed=f"{is_lost(f'get(statuses, back - {horizon})')} IS TRUE",
        label="double(lapsed)",
    )
    return with_feature_vector(labelled.filter(is_buying("status")), features)


def lapse_risk(spine: DataFrame, horizon: int = 6, hold_out: int = 6) -> DataFrame:
    """Predict the probability that a series buying at the cutoff is lost ``horizon`` months later.

    The cutoff is ``hold_out`` months before the latest month; ``hold_out=0`` scores the current series.
    To avoid leakage, the model trains only on buying months whose outcome was known by the cutoff. The horizon
    is reduced if the history is too short. If all training labels are the same, every series gets the smoothed
    base rate. ``lapsed`` flags the series that are lost in the latest month, for evaluating the predictions.
    """
    months = get_distinct_months(spine)
    max_offset = months_between(months[0], months[-1])
    horizon = max(min(horizon, max_offset - hold_out), 1)
    history = series_history(spine, months[0], months[-1])
    history = materialize(
        history.selectExpr(
            *SERIES_KEYS,
            "recent",
            "statuses",
            f"get(exact, {hold_out}) AS cutoff_sales",
        )
    )

    forecast_origins = derive_columns(
        history, back=f"explode(sequence(0, {max_offset}))"
    ).filter(f"back >= {hold_out + horizon}")
    training = materialize(
        _build_examples(forecast_origins, horizon).select("features", "label")
    )
    scored = _build_examples(derive_columns(history, back=str(hold_out)), hold_out)
    label_counts = collect_aggregates(
        training, examples="count(*)", lapses="count_if(label = 1)"
    )
    if 0 < label_counts.lapses < label_counts.examples:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3, predictionCol="risk"
        )
        scored = estimator.fit(training).transform(scored)
    else:
        scored = derive_columns(
            scored, risk=f"{label_counts.lapses + 1} / {label_counts.examples + 2}"
        )
    return scored.selectExpr(*SERIES_KEYS, "cutoff_sales", "lapsed", "risk")
