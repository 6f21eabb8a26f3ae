"""Detect when a clinic stopped buying an item, and compute its pre-loss baseline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from peerlift.columns import (
    CLINIC_ID,
    ITEM_KEYS,
    LOST_STATUSES,
    MONTH,
    SERIES_KEYS,
    STATUS,
    per_measure,
)
from peerlift.functions import bitmaps
from peerlift.functions.frames import aggregate, derive_columns, repartition_by_keys
from peerlift.functions.literals import literal
from peerlift.functions.months import add_months, months_between, months_before
from peerlift.operators.key_filter import KeyFilter
from peerlift.operators.series import HAS_AMOUNT, SeriesAggregation
from peerlift.session import fits_broadcast
from peerlift.settings import Settings
from peerlift.sources.scratch import materialize_compact


def first_loss_agg(
    months: Sequence[date], baseline_months: tuple[int, int]
) -> SeriesAggregation:
    """Build the aggregation for ``lost_start_month``, the first lost month whose next observed month is also lost.

    ``baseline_rows`` flags series with rows in the pre-loss baseline period; ``baseline_sales`` and
    ``baseline_volume`` flag those with a non-null amount there, including 0. ``months`` lists the spine's months.

    Sorting every series by month would shuffle the whole spine. Instead, months are recorded in
    bitmaps indexed by age, the number of months before ``as_of``.
    """
    as_of = max(months)
    age = months_before(as_of)
    pages = sorted(
        {months_between(month, as_of) // bitmaps.MONTHS_PER_PAGE for month in months}
    )
    conditions = {"rows": "true"} | per_measure(
        lambda m: {m.name: f"{m.source} IS NOT NULL"}
    )
    partial_aggs = {
        f"{kind}_{page}": bitmaps.bit_or_where(
            bitmaps.bit_mask(age), f"{condition} AND {bitmaps.page_index(age)} = {page}"
        )
        for kind, condition in conditions.items()
        for page in pages
    }
    final_aggs = {name: f"bit_or({name})" for name in partial_aggs} | {
        f"lost_{page}": " | ".join(
            bitmaps.bit_or_where_max(f"rows_{page}", "status", status)
            for status in LOST_STATUSES
        )
        for page in pages
    }

    def in_baseline(kind: str, page: int) -> str:
        min_lag, max_lag = baseline_months
        mask = f"{bitmaps.mask_below(f'onset + {max_lag + 1}', page)} & ~{bitmaps.mask_below(f'onset + {min_lag}', page)}"
        return f"({kind}_{page} & {mask}) <> 0"

    def add_loss_columns(profile: DataFrame) -> DataFrame:
        return derive_columns(
            derive_columns(profile, onset=_onset_age_expr(pages)),
            {
                f"baseline_{kind}": " OR ".join(
                    in_baseline(kind, page) for page in pages
                )
                for kind in conditions
            },
            lost_start_month=f"add_months({literal(as_of)}, -onset)",
        ).drop("onset", *final_aggs)

    return SeriesAggregation(
        labels={"status": STATUS},
        partial=partial_aggs,
        final=final_aggs,
        finish=add_loss_columns,
    )


def _onset_age_expr(pages: Sequence[int]) -> str:
    """Return SQL for the age of the earliest lost month whose next observed month is also lost.

    A left shift moves each lost bit one month earlier. Adding the missing-month mask then carries it across
    gaps and page boundaries to the previous observed month. With the oldest month on the left::

        observed             1 1 0 1 1
        lost                 0 1 0 1 0
        shifted + missing    1 1 0 0 0
        AND lost             0 1 0 0 0    the onset was three months ago
    """
    onsets, carry = [], "0"
    for page in pages:
        precedes_loss = (
            f"((lost_{page} << 1) + (rows_{page} ^ {bitmaps.FULL_PAGE_MASK}) + {carry})"
        )
        onsets.append(bitmaps.highest_set_bit(f"{precedes_loss} & lost_{page}", page))
        carry = f"({precedes_loss} >> {bitmaps.MONTHS_PER_PAGE})"
    return f"coalesce({', '.join(reversed(onsets))})"


def add_pre_loss_baseline(
    profile: DataFrame,
    spine: DataFrame,
    as_of: date,
    settings: Settings,
    lost_count: int,
    num_tasks: int | None = None,
) -> DataFrame:
    """Add ``lost_monthly_*``: each series' total over its pre-loss baseline period, divided by 12.

    The period depends on the output of ``first_loss_agg``, so this rescans the spine, filtered to rows
    with an amount. ``lost_count`` is the measured number of series with a loss. If there are too
    many to broadcast, rows are Bloom-filtered before the shuffle and pre-aggregated by series and month
    to avoid hot keys. Those joins need explicit hints: a materialized profile takes only a few bytes per row,
    so Spark would mistake millions of series for a small table and collect them on the driver.
    On that path, the result is partitioned by clinic into ``num_tasks`` partitions. Both paths materialize
    the sums, so reusing the result does not scan the spine again.
    """
    min_lag, max_lag = settings.baseline_months_before_loss
    start = f"add_months(lost_start_month, -{max_lag})"
    end = f"add_months(lost_start_month, -{min_lag})"
    losses = profile.filter("baseline_rows").select(*SERIES_KEYS, "lost_start_month")
    amounts = spine.filter(
        f"{HAS_AMOUNT} AND {MONTH} < {literal(add_months(as_of, -min_lag))}"
    )
    sums = per_measure(lambda m: {m.source: f"sum({m.source})"})

    if fits_broadcast(spine.sparkSession, lost_count):
        baseline = amounts.join(broadcast(losses), SERIES_KEYS).filter(
            f"{MONTH} BETWEEN {start} AND {end}"
        )
        joined = profile.join(
            broadcast(materialize_compact(aggregate(baseline, SERIES_KEYS, sums))),
            SERIES_KEYS,
            "left",
        )
    else:
        candidates, _ = KeyFilter.of(losses.select(*SERIES_KEYS), lost_count).split(
            amounts
        )
        monthly_totals = aggregate(candidates, [*SERIES_KEYS, MONTH], sums).join(
            losses.hint("merge"), SERIES_KEYS
        )
        totals = aggregate(
            monthly_totals.filter(f"{MONTH} BETWEEN {start} AND {end}"),
            SERIES_KEYS,
            sums,
        )
        joined = _join_by_clinic(profile, materialize_compact(totals), num_tasks)

    baseline_exprs = per_measure(
        lambda m: {
            f"lost_monthly_{m}": f"IF(baseline_{m}, coalesce(double({m.source}), 0D) / 12, NULL)"
        }
    )
    return derive_columns(joined, baseline_exprs).drop(*sums)


def _join_by_clinic(
    profile: DataFrame, facts: DataFrame, num_tasks: int | None
) -> DataFrame:
    """Left join on the series keys, keeping the wide profile partitioned by clinic for downstream windows."""
    profile, facts = (
        repartition_by_keys(df, [CLINIC_ID], num_tasks) for df in (profile, facts)
    )
    value_cols = facts.drop(*SERIES_KEYS).columns
    item_key = f"struct({', '.join(ITEM_KEYS)})"
    item_map = f"map_from_entries(collect_list(struct({item_key}, struct({', '.join(value_cols)}))))"
    joined = profile.join(
        aggregate(facts, [CLINIC_ID], _by_item=item_map).hint("merge"),
        CLINIC_ID,
        "left",
    )
    return derive_columns(
        joined,
        {col: f"try_element_at(_by_item, {item_key}).{col}" for col in value_cols},
    ).drop("_by_item")
