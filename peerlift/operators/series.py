"""Condense the sales spine to one row per series in a single scan.

The spine is by far the largest table, and one account may hold a third of it. Every fact that the
rules need is therefore a ``Fold``: fixed-width aggregates that combine inside each scan task before
anything is shuffled. Text columns are grouping keys rather than aggregates in that first step,
which keeps it a generated hash aggregation. Any number of folds share the scan. Where a scan task
would meet too many series for that, ``condensing`` deals the rows out by clinic first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from peerlift.columns import (
    CLINIC_ID,
    CLINIC_STATUS,
    MEASURES,
    MONTH,
    SALES,
    SERIES_KEYS,
    STATUS,
    MONTHS_SINCE_ACTIVATION,
    TIER,
    VOLUME,
    Measure,
    per_measure,
)
from peerlift.functions.frames import aggregate, derive_columns, collect_aggregates
from peerlift.functions.literals import literal
from peerlift.functions.months import in_month_range, in_trailing_year
from peerlift.functions.numbers import MONEY_TYPE
from peerlift.operators.condensing import apply_aggregation

HAS_AMOUNT = f"({SALES.source} <> 0 OR {VOLUME.source} <> 0)"

# An empty spine gives empty results whatever its latest month is taken to be.
_PLACEHOLDER_MONTH = date(2000, 1, 1)

# A month and a 32-bit streak share one bigint, month first; 0 in the low bits means no streak.
_STREAK_BITS, _STREAK_SHIFT = 33, 2**32


@dataclass(frozen=True)
class SeriesAggregation:
    """Facts about a series, as a two-step aggregation.

    ``partial`` aggregates spine rows by series and ``labels``; ``final`` aggregates those by
    series; ``finish`` tidies up. ``rows`` is the part of the spine that the fold needs, but it must
    give the same facts when it sees more.
    """

    partial: dict[str, str]
    final: dict[str, str]
    labels: dict[str, str] = field(default_factory=dict)
    rows: str = "true"
    finish: Callable[[DataFrame], DataFrame] | None = None


def combine_aggregations(*folds: SeriesAggregation) -> SeriesAggregation:
    """One fold with the facts of several."""
    steps = [fold.finish for fold in folds if fold.finish]
    return SeriesAggregation(
        partial={name: sql for fold in folds for name, sql in fold.partial.items()},
        final={name: sql for fold in folds for name, sql in fold.final.items()},
        labels={name: sql for fold in folds for name, sql in fold.labels.items()},
        rows=" OR ".join(fold.rows for fold in folds),
        finish=lambda profile: reduce(lambda rows, step: step(rows), steps, profile),
    )


def build_series_profile(
    spine: DataFrame,
    *folds: SeriesAggregation,
    partition_by: Sequence[str] = (CLINIC_ID,),
) -> DataFrame:
    """The series profile: one row per series that some fold needs, with the facts of all folds.

    After the first step a clinic has a few rows per item, so it is safe to partition by clinic,
    which later windows reuse.
    """
    fold = combine_aggregations(*folds)
    keys = [*SERIES_KEYS, *fold.labels]
    profile = apply_aggregation(
        derive_columns(spine.filter(fold.rows), fold.labels),
        keys,
        lambda rows: aggregate(rows, keys, fold.partial),
        lambda parts: aggregate(parts, SERIES_KEYS, fold.final),
        partition_by,
    )
    return fold.finish(profile)


def get_distinct_months(spine: DataFrame) -> list[date]:
    """The distinct months of the spine, in order."""
    return sorted(row[0] for row in spine.select(MONTH).distinct().collect()) or [
        _PLACEHOLDER_MONTH
    ]


def get_latest_month(spine: DataFrame) -> date:
    """``as_of``, the spine's greatest month."""
    return collect_aggregates(spine, month=f"max({MONTH})").month or _PLACEHOLDER_MONTH


def period_sums_agg(
    period: str, rows: str, measures: Sequence[Measure] = MEASURES
) -> SeriesAggregation:
    """``<period>_sales`` and ``<period>_volume``, and ``in_<period>`` if the series has such rows.

    Exact sums are the dearest part of the scan, so a measure that is not in ``measures`` is left null.
    """
    sums = {f"{period}_{m}": f"sum({m.source}) FILTER (WHERE {rows})" for m in measures}
    return SeriesAggregation(
        partial=sums | {f"in_{period}": f"bool_or({rows})"},
        final=per_measure(lambda m: {f"{period}_{m}": f"CAST(NULL AS {MONEY_TYPE})"})
        | {name: f"sum({name})" for name in sums}
        | {f"in_{period}": f"bool_or(in_{period})"},
        rows=rows,
    )


def trailing_year_agg(
    as_of: date, measures: Sequence[Measure] = MEASURES
) -> SeriesAggregation:
    """``period_sums`` named ``trailing``, over the twelve months through ``as_of``."""
    return period_sums_agg("trailing", in_trailing_year(as_of), measures)


def prior_year_agg(as_of: date) -> SeriesAggregation:
    """``period_sums`` named ``prior``, 24 to 13 months back, and how many months have amounts."""
    sums = period_sums_agg("prior", in_month_range(as_of, -24, -13))
    marks = f"bit_or(1 << month({MONTH})) FILTER (WHERE {sums.rows} AND {{amount}} IS NOT NULL)"
    partial = per_measure(
        lambda m: {f"prior_{m}_months": marks.format(amount=m.source)}
    )
    return combine_aggregations(
        sums,
        SeriesAggregation(
            partial,
            {name: f"bit_count(bit_or({name}))" for name in partial},
            rows=sums.rows,
        ),
    )


def encode_streak_expr() -> str:
    """A spine row's month and streak as one number, whose maximum is the latest greatest streak."""
    return f"shiftleft(bigint(unix_date({MONTH})), {_STREAK_BITS}) + coalesce({MONTHS_SINCE_ACTIVATION} + {_STREAK_SHIFT}, 0)"


def decode_streak_expr(stamp: str) -> str:
    return f"nullif({stamp} & {2**_STREAK_BITS - 1}, 0) - {_STREAK_SHIFT}"


def run_year_agg(
    run_month: date, measures: Sequence[Measure] = MEASURES
) -> SeriesAggregation:
    """``period_sums`` named ``run`` for the year to the run month, with ``run_tier`` and ``run_stamp``."""
    sums = period_sums_agg("run", in_trailing_year(run_month), measures)
    return SeriesAggregation(
        labels={"tier": TIER},
        partial=sums.partial
        | {"run_stamp": f"max({encode_streak_expr()}) FILTER (WHERE {sums.rows})"},
        final=sums.final
        | {
            "run_stamp": "max(run_stamp)",
            "run_tier": "max(tier) FILTER (WHERE in_run)",
        },
        rows=sums.rows,
    )


def last_month_agg() -> SeriesAggregation:
    """``last_month``, the latest month with a row. With this fold, a profile has every series ever seen."""
    return SeriesAggregation(
        partial={"last_month": f"max({MONTH})"}, final={"last_month": "max(last_month)"}
    )


def latest_labels_agg() -> SeriesAggregation:
    """``last_listed``, and the greatest tier and statuses among that month's rows."""
    labels = {"tier": TIER, "clinic_status": CLINIC_STATUS, "status": STATUS}
    latest = {
        column: f"max(struct(last_month, {label})).{label}"
        for label, column in labels.items()
    }
    return combine_aggregations(
        last_month_agg(), SeriesAggregation(labels=labels, partial={}, final=latest)
    )


def month_status_agg(month: date, name: str) -> SeriesAggregation:
    """The greatest status among the series' rows of exactly that month."""
    rows = f"{MONTH} = {literal(month)}"
    return SeriesAggregation(
        labels={"status": STATUS},
        partial={f"gives_{name}": f"bool_or({rows})"},
        final={name: f"max(status) FILTER (WHERE gives_{name})"},
        rows=rows,
    )


def last_purchase_agg() -> SeriesAggregation:
    """``last_purchase_month``: the latest month with a row of positive sales."""
    rows = f"{SALES.source} > 0"
    return SeriesAggregation(
        partial={"last_purchase_month": f"max({MONTH}) FILTER (WHERE {rows})"},
        final={"last_purchase_month": "max(last_purchase_month)"},
        rows=rows,
    )
