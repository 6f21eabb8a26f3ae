"""Source data audits that detect issues a run would otherwise silently ignore."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from peerlift.columns import (
    ACTION_COUNTS,
    CLINIC_ID,
    CLINIC_NAME,
    MONTH,
    SALES,
    SERIES_KEYS,
    STATUS,
    TERRITORY,
    TERRITORY_CODE,
    TIER,
)
from peerlift.functions.frames import aggregate, derive_columns, union_all
from peerlift.functions.months import in_trailing_year, months_before
from peerlift.functions.numbers import ZERO_MONEY
from peerlift.operators.condensing import apply_aggregation
from peerlift.operators.segmentation import summarize_activity


def find_source_conflicts(spine: DataFrame, directory: DataFrame) -> DataFrame:
    """Find clinics with more than one tier, name or territory code. Null counts as a distinct value."""
    attributes = {
        "tier": (spine, TIER),
        "name": (directory, CLINIC_NAME),
        "territory_code": (directory, TERRITORY_CODE),
    }
    distinct_values = union_all(
        df.selectExpr(
            CLINIC_ID, f"'{attribute}' AS attribute", f"{column} AS value"
        ).distinct()
        for attribute, (df, column) in attributes.items()
    )
    return aggregate(
        distinct_values,
        [CLINIC_ID, "attribute"],
        value_count="count(*)",
        has_null="bool_or(value IS NULL)",
        least_value="min(value)",
        greatest_value="max(value)",
    ).filter("value_count > 1")


def find_dropped_clinics(
    spine: DataFrame, actions: DataFrame, as_of: date
) -> DataFrame:
    """Find clinics excluded from the report for having no territory, with their series count and trailing-year sales."""
    series = aggregate(
        spine,
        SERIES_KEYS,
        sales=f"sum({SALES.source}) FILTER (WHERE {in_trailing_year(as_of)})",
    )
    clinics = aggregate(
        series,
        [CLINIC_ID],
        series_count="count(*)",
        sales_12m=f"coalesce(sum(sales), {ZERO_MONEY})",
    )
    territory_lookup = actions.selectExpr(CLINIC_ID, TERRITORY, "true AS is_known")
    dropped_clinics = clinics.join(territory_lookup, CLINIC_ID, "left").filter(
        f"{TERRITORY} IS NULL"
    )
    reason_expr = "IF(is_known, 'no territory', 'no action summary') AS drop_reason"
    return dropped_clinics.selectExpr(
        CLINIC_ID, reason_expr, "series_count", "sales_12m"
    )


def spine_grain_audit(spine: DataFrame, as_of: date) -> DataFrame:
    """Find series with duplicate months, or with missing months between their first month and ``as_of``.

    Row counts are pivoted into twelve columns per year to allow partial aggregation before the shuffle.
    """
    month_count_aggs = {
        f"rows_{month}": f"count_if(number = {month})" for month in range(1, 13)
    }
    date_range_aggs = {
        "first_month": "min(first_month)",
        "last_month": "max(last_month)",
    }

    def count_months_where(condition: str) -> str:
        return " + ".join(
            f"int({condition.format(rows=column)})" for column in month_count_aggs
        )

    dated_spine = derive_columns(
        spine,
        year=f"year({MONTH})",
        number=f"month({MONTH})",
        first_month=MONTH,
        last_month=MONTH,
    )
    keys = [*SERIES_KEYS, "year", STATUS]
    audit_aggs = {
        "row_count": "sum(row_count)",
        "repeated_months": count_months_where("sum({rows}) > 1"),
        "conflicting_months": count_months_where(
            f"count_if({{rows}} > 0 AND {STATUS} IS NOT NULL) > 1"
        ),
    }

    def aggregate_by_series(status_counts: DataFrame) -> DataFrame:
        yearly_counts = aggregate(
            status_counts,
            [*SERIES_KEYS, "year"],
            date_range_aggs | audit_aggs,
            listed=count_months_where("sum({rows}) > 0"),
        )
        return aggregate(
            yearly_counts,
            SERIES_KEYS,
            date_range_aggs | {name: f"sum({name})" for name in audit_aggs},
            missing_months=f"{months_before(as_of, 'min(first_month)')} + 1 - sum(listed)",
        )

    series_audit = apply_aggregation(
        dated_spine,
        keys,
        lambda df: aggregate(
            df, keys, month_count_aggs | date_range_aggs, row_count="count(*)"
        ),
        aggregate_by_series,
    )
    return series_audit.filter("repeated_months > 0 OR missing_months > 0")


def reconcile_clinic_totals(spine: DataFrame) -> DataFrame:
    """Find clinic months where summed item sales do not exactly match every reported clinic total."""
    return aggregate(
        spine,
        [CLINIC_ID, MONTH],
        row_count="count(*)",
        item_sales=f"coalesce(sum({SALES.source}), {ZERO_MONEY})",
        stated_min="min(sales_usd_clinic)",
        stated_max="max(sales_usd_clinic)",
    ).filter("NOT (stated_min <=> item_sales AND stated_max <=> item_sales)")


def find_action_record_mismatches(activity: DataFrame, actions: DataFrame) -> DataFrame:
    """Find clinics and action types where the reps' recorded date is null or predates the latest logged month.

    Recency and eligibility are based on the reps' records, so these clinics appear more overdue than they are.
    """

    def unpivot_actions(
        df: DataFrame, total_column: str, date_column: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"'{kind}', total_{kind}s, last_{kind}" for kind in ACTION_COUNTS
        )
        return df.selectExpr(
            CLINIC_ID,
            f"stack({len(ACTION_COUNTS)}, {stack_args}) AS (action_kind, {total_column}, {date_column})",
        )

    logged_actions = unpivot_actions(
        summarize_activity(activity), "logged_total", "logged_month"
    ).filter("logged_month IS NOT NULL")
    joined = logged_actions.join(
        unpivot_actions(actions, "recorded_total", "recorded_date"),
        [CLINIC_ID, "action_kind"],
    )
    return joined.filter("recorded_date IS NULL OR recorded_date < logged_month")
