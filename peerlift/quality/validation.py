"""Validate a run against the production export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from peerlift.functions.frames import aggregate, derive_columns, union_all
from peerlift.functions.numbers import percent
from peerlift.quality import profiles
from peerlift.quality.exports import read_report_pair
from peerlift.quality.layouts import ColumnMatch
from peerlift.quality.profiles import RUN
from peerlift.sources.csv_files import union_quarantined_lines
from peerlift.sources.scratch import scratch_scope, store_all

_SUMMARY_COLUMNS = [
    RUN,
    "row_count",
    "scheduled_month",
    "clinics",
    "territories",
    "min_rows_per_clinic",
    "max_rows_per_clinic",
    "max_sampled_clinics",
    "over_cap",
    "education_rows",
    "education_pct",
    "opp_mean",
    "opp_median",
    "opp_max",
    "zero_pct",
    "volume_nonzero_pct",
    "top_seller_pct",
]


@dataclass(frozen=True)
class ValidationResult:
    summary: DataFrame
    label_mix: DataFrame
    quarantine: DataFrame
    columns: ColumnMatch


@dataclass(frozen=True)
class Tolerances:
    """Maximum allowed drift from production. The runs are based on different months, so some drift is expected."""

    size_pct: float = 10.0
    opportunity_mean_pct: float = 35.0
    education_points: float = 1.0
    zero_points: float = 10.0
    top_seller_points: float = 10.0
    label_mix_points: float = 10.0
    vanished_label_points: float = 1.0


def summarize_runs(reports: DataFrame, cap: int) -> DataFrame:
    """Return one row per run with its grain, sample cap, opportunity distribution and targeting metrics."""
    metrics = profiles.join_run_metrics(
        profiles.profile_runs(reports),
        profiles.profile_opportunity(reports, junk_as_zero=True),
    )
    return derive_columns(metrics, over_cap=f"max_sampled_clinics > {cap}").selectExpr(
        *_SUMMARY_COLUMNS
    )


@scratch_scope()
def validate_against_production(
    spark: SparkSession,
    report_path: str,
    production_path: str,
    results_dir: str,
    cap: int,
) -> ValidationResult:
    """Profile two exported reports for comparison, labelled as the ``current`` and ``production`` runs.

    The summary, label mix and any malformed lines are written to ``results_dir``.
    """
    paths = {"current": report_path, "production": production_path}
    loads, column_match = read_report_pair(
        spark, paths, {*profiles.PROFILED_COLUMNS, *profiles.LABEL_COLUMNS}
    )
    reports = profiles.union_runs(**{run: load.rows for run, load in loads.items()})
    metrics = {
        "summary": summarize_runs(reports, cap),
        "label_mix": profiles.label_mix(reports),
    }
    return ValidationResult(
        **store_all(results_dir, **metrics, quarantine=union_quarantined_lines(loads)),
        columns=column_match,
    )


def evaluate_drift(
    summary: DataFrame,
    label_mix: DataFrame,
    cap: int,
    tolerances: Tolerances | None = None,
) -> DataFrame:
    """Return one row per check with its drift and tolerance. ``trusted`` is true if every check passed.

    Drift is a percentage of the production value for counts and mean opportunity, and is in percentage
    points for rates. For a label mix it is the total variation distance: the share of rows that would
    need relabelling to match production. A check fails if it cannot be evaluated, e.g. for an empty run.
    """
    limits = tolerances or Tolerances()
    checks = union_all(
        [
            _build_metric_checks(summary, cap, limits),
            _build_label_checks(label_mix, limits),
        ]
    )
    check_results = derive_columns(checks, passed="(drift <= tolerance) IS TRUE")
    overall_result = aggregate(
        check_results, [], checks="collect_list(struct(*))", trusted="bool_and(passed)"
    )
    return overall_result.selectExpr("inline(checks)", "trusted")


def _check_expr(
    name: str, current: str, production: str, drift: str, tolerance: float
) -> str:
    fields = {
        "current_value": current,
        "production_value": production,
        "drift": drift,
        "tolerance": tolerance,
    }
    return f"struct('{name}' AS check_name, {', '.join(f'double({expr}) AS {alias}' for alias, expr in fields.items())})"


def _build_metric_checks(summary: DataFrame, cap: int, limits: Tolerances) -> DataFrame:
    def build_absolute_check(metric: str, tolerance: float) -> str:
        return _check_expr(
            metric,
            f"ours.{metric}",
            f"theirs.{metric}",
            f"abs(ours.{metric} - theirs.{metric})",
            tolerance,
        )

    def build_relative_check(metric: str, tolerance: float) -> str:
        current = f"ours.{metric}"
        production = f"theirs.{metric}"
        drift = f"IF({current} = {production}, 0, abs({percent(f'{current} - {production}', production)}))"
        return _check_expr(metric, current, production, drift, tolerance)

    sampled_column = "max_sampled_clinics"
    excess_expr = (
        f"IF(ours.{sampled_column} <= {cap}, 0, ours.{sampled_column} - {cap})"
    )
    checks = [
        _check_expr(
            "sample_cap",
            f"ours.{sampled_column}",
            f"theirs.{sampled_column}",
            excess_expr,
            0,
        ),
        build_relative_check("clinics", limits.size_pct),
        build_relative_check("row_count", limits.size_pct),
        build_relative_check("opp_mean", limits.opportunity_mean_pct),
        build_absolute_check("zero_pct", limits.zero_points),
        build_absolute_check("education_pct", limits.education_points),
        build_absolute_check("top_seller_pct", limits.top_seller_points),
    ]
    runs_by_alias = {"ours": "current", "theirs": "production"}
    pivoted_summary = aggregate(
        summary,
        [],
        {
            alias: f"first(struct(*)) FILTER (WHERE {RUN} = '{run}')"
            for alias, run in runs_by_alias.items()
        },
    )
    return pivoted_summary.selectExpr(f"inline(array({', '.join(checks)}))")


def _build_label_checks(label_mix: DataFrame, limits: Tolerances) -> DataFrame:
    def total_variation_expr(column: str) -> str:
        return f"sum(abs(current_pct - production_pct)) FILTER (WHERE column_name = '{column}') / 2"

    max_missing_pct_expr = "max(IF(current_rows = 0, production_pct, 0))"
    checks = [
        _check_expr(
            f"mix of {c}",
            "NULL",
            "NULL",
            total_variation_expr(c),
            limits.label_mix_points,
        )
        for c in profiles.LABEL_COLUMNS
    ]
    checks.append(
        _check_expr(
            "largest vanished label",
            "0",
            max_missing_pct_expr,
            max_missing_pct_expr,
            limits.vanished_label_points,
        )
    )
    return aggregate(label_mix, [], checks=f"array({', '.join(checks)})").selectExpr(
        "inline(checks)"
    )
