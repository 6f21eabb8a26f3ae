"""Historical analyses: status transitions, sales lift from field actions, and seasonality backtesting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from peerlift.columns import (
    ACTION_COUNTS,
    CLINIC_ID,
    ITEM_KEYS,
    MONTH,
    SALES,
    SERIES_KEYS,
    STATUS,
)
from peerlift.functions import bitmaps
from peerlift.functions.frames import aggregate, derive_columns, collect_aggregates
from peerlift.functions.literals import literal
from peerlift.functions.months import month_from_index, month_index
from peerlift.functions.numbers import ZERO_MONEY, safe_divide
from peerlift.operators.windows import over


def _aggregate_series_months(spine: DataFrame) -> DataFrame:
    """Return one row per series and ``month`` index, with the maximum ``status`` and total ``sales``.

    Most months have no sales. These are shuffled as one bitmap per series and status, and unpacked
    afterwards. ``lane``, a hash of the series keys, is the first key because it sorts faster than strings.
    """
    month = month_index(MONTH)
    packed = aggregate(
        derive_columns(
            spine,
            page=bitmaps.page_index(month),
            sold_in=f"IF({SALES.source} <> 0, {MONTH}, NULL)",
        ),
        [*SERIES_KEYS, STATUS, "page", "sold_in"],
        listed=bitmaps.bit_or_where(bitmaps.bit_mask(month)),
        sales=f"sum({SALES.source})",
    )
    by_series = derive_columns(
        packed, lane=f"xxhash64({', '.join(SERIES_KEYS)})"
    ).repartition("lane")
    month_range = f"sequence({bitmaps.lowest_set_bit('listed', 'page')}, {bitmaps.highest_set_bit('listed', 'page')})"
    unpacked = by_series.selectExpr("*", f"explode({month_range}) AS month").filter(
        f"listed & {bitmaps.bit_mask('month')} <> 0"
    )
    return aggregate(
        unpacked,
        ["lane", *SERIES_KEYS, "month"],
        status=f"coalesce(max({STATUS}), 'Unknown')",
        sales=f"coalesce(sum(sales), {ZERO_MONEY})",
    )


def status_transitions(spine: DataFrame) -> DataFrame:
    """Count clinics and sum their change in sales per month, item and status transition."""
    series_window = over(["lane", *SERIES_KEYS], ["month"])
    transitions = _aggregate_series_months(spine).selectExpr(
        f"{month_from_index('month')} AS {MONTH}",
        *ITEM_KEYS,
        f"lag(status) {series_window} AS from_status",
        "status AS to_status",
        f"sales - lag(sales) {series_window} AS change",
    )
    return aggregate(
        transitions.filter("from_status IS NOT NULL"),
        [MONTH, *ITEM_KEYS, "from_status", "to_status"],
        clinics="count(*)",
        sales_change="sum(change)",
    )


def clinic_sales_by_month(spine: DataFrame) -> DataFrame:
    """Return one row per clinic, with a ``sales_by_month`` map covering the months in which it has rows."""
    monthly_sales = aggregate(spine, [CLINIC_ID, MONTH], sales=f"sum({SALES.source})")
    return aggregate(
        monthly_sales,
        [CLINIC_ID],
        sales_by_month=f"map_from_entries(collect_list(struct({MONTH}, sales)))",
    )


def sum_sales_at_offsets(offsets: Sequence[int], month: str = MONTH) -> str:
    """Build an exact sum of ``sales_by_month`` at the given offsets from ``month``."""
    return " + ".join(
        f"coalesce(sales_by_month[add_months({month}, {offset})], {ZERO_MONEY})"
        for offset in offsets
    )


def monthly_action_flags(activity: DataFrame) -> DataFrame:
    """Return one row per clinic and month in ``activity``, with a ``had_<kind>`` flag per action type."""
    flags = {
        f"had_{kind}": f"bool_or(({count_column} > 0) IS TRUE)"
        for kind, count_column in ACTION_COUNTS.items()
    }
    return aggregate(
        activity.filter(f"{CLINIC_ID} IS NOT NULL AND {MONTH} IS NOT NULL"),
        [CLINIC_ID, MONTH],
        flags,
    )


def action_lift(spine: DataFrame, activity: DataFrame, months: int = 3) -> DataFrame:
    """Compare sales before and after each action type, for actions with both periods in the spine's date range."""
    bounds = collect_aggregates(
        spine,
        first=f"add_months(min({MONTH}), {months})",
        last=f"add_months(max({MONTH}), -{months})",
    )
    in_range = monthly_action_flags(activity).filter(
        f"{MONTH} >= {literal(bounds.first)} AND {MONTH} <= {literal(bounds.last)}"
    )
    with_sales = derive_columns(
        in_range.join(clinic_sales_by_month(spine), CLINIC_ID),
        before=sum_sales_at_offsets(range(-months, 0)),
        after=sum_sales_at_offsets(range(1, months + 1)),
    )
    kinds = ", ".join(f"IF(had_{kind}, '{kind}', NULL)" for kind in ACTION_COUNTS)
    events = with_sales.selectExpr(
        f"explode(array_compact(array({kinds}))) AS action_kind",
        MONTH,
        "before",
        "after",
    )
    return aggregate(
        events,
        ["action_kind", MONTH],
        event_count="count(*)",
        improved_count="count_if(after > before)",
        sales_before="sum(before)",
        sales_after="sum(after)",
        sales_ratio=f"IF(sum(before) > 0, {safe_divide('sum(after)', 'sum(before)')}, NULL)",
    )


def seasonality_blend_errors(
    inputs: DataFrame, peer_weights_pct: Sequence[int] = (0, 25, 50, 75, 100)
) -> DataFrame:
    """Compute each seasonality blend's absolute error against trailing-year monthly sales, per tier group.

    ``inputs`` has twelve rows per series, as from ``add_forecast_inputs``, with shares fitted on earlier data.
    """

    def build_error_entry(weight: int) -> str:
        blend = f"{weight} * cluster_sales_distribution_monthly + {100 - weight} * clinic_sales_distribution_monthly"
        return f"{weight}, sum(abs(year_sales * ({blend}) / 100 - ly_monthly_sales))"

    tier_errors = aggregate(
        derive_columns(inputs, year_sales="double(trailing_sales)"),
        ["tier_group"],
        series_count="count_if(months_ahead = 1)",
        actual_sales="sum(trailing_sales) FILTER (WHERE months_ahead = 1)",
        errors=f"map({', '.join(map(build_error_entry, peer_weights_pct))})",
    )
    return tier_errors.selectExpr(
        "*", "explode(errors) AS (peer_weight_pct, abs_error)"
    ).selectExpr(
        "tier_group",
        "peer_weight_pct",
        "series_count",
        "actual_sales",
        "abs_error",
        f"{safe_divide('abs_error', 'actual_sales')} AS error_ratio",
    )
