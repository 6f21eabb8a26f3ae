"""Profiling metrics for exported reports. Each accepts rows from any number of runs, identified by ``run_label``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from peerlift.columns import CATEGORY, ITEM_KEYS, SPECIES
from peerlift.functions.frames import aggregate, derive_columns, union_all
from peerlift.functions.literals import literal
from peerlift.functions.numbers import parse_number, percent
from peerlift.operators.windows import over, choose_window_strategy

RUN = "run_label"
REP = "clinic_sales_rep_or_tm"
RANK = "opportunity_ranking_within_clinic"
IS_EDUCATION = "disease_category_education_flag = 1"

LABEL_COLUMNS = (
    "scenario_clinic_disease_category",
    "action_recommendation",
    "disease_category_opportunity_classification",
)

# Report columns required by the metrics below.
PROFILED_COLUMNS = (
    "clinic_id",
    *ITEM_KEYS,
    REP,
    RANK,
    "has_sample",
    "disease_category_education_flag",
    "disease_category_share_pct",
    "monthly_opportunity",
    "monthly_opportunity_volume",
    "scheduled_month",
)

# Thirteen categories for each of two species.
ITEMS_PER_CLINIC = 26

_ACTION_AGGS = {
    "rows": "count(*)",
    "is_sampled": "bool_or(has_sample)",
    "educations": f"count_if({IS_EDUCATION})",
}
_TERRITORY_ACTION_AGGS = {
    "row_count": "sum(rows)",
    "sampled_clinics": "count_if(is_sampled)",
    "education_rows": "sum(educations)",
    "education_clinics": "count_if(educations > 0)",
}


def union_runs(**reports: DataFrame) -> DataFrame:
    """Union the reports, using each keyword argument name as its ``run_label``."""
    return union_all(
        derive_columns(report, {RUN: literal(label)})
        for label, report in reports.items()
    )


def join_run_metrics(*metrics: DataFrame) -> DataFrame:
    """Left-join DataFrames with one row per run, keeping only the runs in the first."""
    return reduce(lambda left, right: left.join(right, RUN, "left"), metrics)


def profile_grain(reports: DataFrame) -> DataFrame:
    """Return each run's scheduled month, its row, clinic and territory counts, and min and max rows per clinic."""
    clinic_territories = aggregate(
        reports, [RUN, "clinic_id", REP], rows="count(*)", month="max(scheduled_month)"
    )
    clinics = aggregate(
        clinic_territories, [RUN, "clinic_id"], rows="sum(rows)", month="max(month)"
    )
    return join_run_metrics(
        aggregate(
            clinics,
            [RUN],
            row_count="sum(rows)",
            scheduled_month="max(month)",
            clinics="count(*)",
            min_rows_per_clinic="min(rows)",
            max_rows_per_clinic="max(rows)",
        ),
        aggregate(reports, [RUN], territories=f"count(DISTINCT {REP})"),
    )


def find_grain_violations(
    reports: DataFrame, expected_rows: int = ITEMS_PER_CLINIC
) -> DataFrame:
    """Find clinics that do not have exactly ``expected_rows`` rows, one per item, ranked consecutively from 1."""
    return aggregate(
        reports,
        [RUN, "clinic_id"],
        row_count="count(*)",
        item_count=f"count(DISTINCT {CATEGORY}, {SPECIES})",
        ranks_complete=f"count(DISTINCT {RANK}) = count(*) AND min({RANK}) <=> 1 AND max({RANK}) <=> count(*)",
    ).filter(
        f"row_count <> {expected_rows} OR item_count <> {expected_rows} OR NOT ranks_complete"
    )


def audit_sample_cap(reports: DataFrame, cap: int) -> DataFrame:
    """Check each territory's sampled clinic count against the cap and count its education recommendations."""
    clinics = aggregate(
        reports.filter(f"{REP} IS NOT NULL"), [RUN, REP, "clinic_id"], _ACTION_AGGS
    )
    return aggregate(
        clinics, [RUN, REP], _TERRITORY_ACTION_AGGS, clinics="count(*)"
    ).selectExpr(
        RUN,
        REP,
        "row_count",
        "clinics",
        "sampled_clinics",
        f"sampled_clinics > {cap} AS over_cap",
        "education_rows",
        "education_clinics",
        f"{percent('education_clinics', 'clinics')} AS education_clinic_pct",
    )


def profile_opportunity(reports: DataFrame, junk_as_zero: bool) -> DataFrame:
    """Return each run's mean, exact median and maximum opportunity, and the percentage of zero values.

    Null and unparseable values count as 0 if ``junk_as_zero`` is set and are skipped otherwise.
    Percentages always use the total row count as the denominator.
    """
    fill_value = "0D" if junk_as_zero else "NULL"
    amounts = reports.selectExpr(
        RUN,
        f"coalesce({parse_number('monthly_opportunity')}, {fill_value}) AS dollars",
        f"{parse_number('monthly_opportunity_volume')} AS pounds",
    )
    stats = aggregate(
        amounts,
        [RUN],
        opp_mean="avg(dollars)",
        opp_max="max(dollars)",
        zero_pct=percent("count_if(dollars = 0)", "count(*)"),
        volume_nonzero_pct=percent("count_if(pounds <> 0)", "count(*)"),
    )
    medians = choose_window_strategy(amounts, [RUN]).percentile_table(
        amounts, [RUN], {"middle": ("dollars", [0.5])}
    )
    return join_run_metrics(stats, medians).selectExpr(
        RUN,
        "opp_mean",
        "middle[0] AS opp_median",
        "opp_max",
        "zero_pct",
        "volume_nonzero_pct",
    )


def profile_runs(reports: DataFrame) -> DataFrame:
    """Compute each run's grain, action and targeting metrics with a single shuffle of the reports.

    Rows are pre-aggregated by clinic, territory and item, so duplicates do not cause skew. A clinic in
    multiple territories counts in each for action metrics, and only in the first for all other metrics.
    """
    clinic_keys = [RUN, "clinic_id"]
    share_expr = "max(nanvl(disease_category_share_pct, NULL))"
    rank_one_count_expr = f"count_if({RANK} = 1)"
    items = aggregate(
        reports,
        [*clinic_keys, REP, *ITEM_KEYS],
        _ACTION_AGGS,
        month="max(scheduled_month)",
        share=share_expr,
        firsts=rank_one_count_expr,
    )
    item_window = over([*clinic_keys, *ITEM_KEYS])
    clinic_window = over(clinic_keys)
    items = derive_columns(
        items.repartition(*clinic_keys),
        share=f"max(share) {item_window}",
        item_firsts=f"sum(firsts) {item_window}",
    )
    clinic_territories = aggregate(
        items,
        [*clinic_keys, REP],
        {name: f"sum({name})" for name in ("rows", "educations", "firsts")},
        is_sampled="bool_or(is_sampled)",
        month="max(month)",
        top_seller=f"min(struct(share IS NULL, -share, {CATEGORY}, {SPECIES}, item_firsts))",
    )
    clinic_territories = derive_columns(
        clinic_territories,
        is_first=f"row_number() {over(clinic_keys, [REP])} = 1",
        clinic_rows=f"sum(rows) {clinic_window}",
        top_seller=f"min(top_seller) {clinic_window}",
    )
    territories = aggregate(
        clinic_territories,
        [RUN, REP],
        _TERRITORY_ACTION_AGGS,
        month="max(month)",
        clinics="count_if(is_first)",
        fewest="min(clinic_rows)",
        most="max(clinic_rows)",
        firsts="sum(firsts)",
        same="sum(IF(is_first, top_seller.item_firsts, 0))",
    )
    return aggregate(
        territories,
        [RUN],
        {name: f"sum({name})" for name in ("row_count", "clinics", "education_rows")},
        scheduled_month="max(month)",
        territories=f"count({REP})",
        min_rows_per_clinic="min(fewest)",
        max_rows_per_clinic="max(most)",
        max_sampled_clinics=f"max(IF({REP} IS NULL, 0, sampled_clinics))",
        education_pct=percent("sum(education_rows)", "sum(row_count)"),
        rank_one_rows="sum(firsts)",
        same_rows="sum(same)",
        top_seller_pct=percent("sum(same)", "sum(firsts)"),
    )


def compute_top_seller_rate(reports: DataFrame) -> DataFrame:
    """Compute how often a clinic's top-ranked recommendation is already its best-selling item. Lower is better."""
    return profile_runs(reports).select(
        RUN, "rank_one_rows", "same_rows", "top_seller_pct"
    )


def label_mix(
    reports: DataFrame, runs: tuple[str, ...] = ("current", "production")
) -> DataFrame:
    """Return the row count and percentage of each status, action and classification in the given runs."""
    stack_args = ", ".join(f"'{column}', {column}" for column in LABEL_COLUMNS)
    labels = reports.filter(reports[RUN].isin(*runs)).selectExpr(
        RUN, f"stack({len(LABEL_COLUMNS)}, {stack_args}) AS (column_name, label)"
    )
    count_aggs = {f"{run}_rows": f"count_if({RUN} = '{run}')" for run in runs}
    label_counts = aggregate(
        labels.filter("label IS NOT NULL"), ["column_name", "label"], count_aggs
    )

    def share_pct_expr(count_column: str) -> str:
        # Use decimal arithmetic so that ties are represented exactly for half-even rounding.
        decimal_pct_expr = f"try_divide(CAST(100 * {count_column} AS decimal(19,0)), sum({count_column}) {over(['column_name'])})"
        return f"coalesce(double(bround({decimal_pct_expr}, 1)), 0D)"

    return derive_columns(
        label_counts, {f"{run}_pct": share_pct_expr(f"{run}_rows") for run in runs}
    )
