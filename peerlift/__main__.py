"""Run the monthly job and its checks from a shell or a scheduler: ``python -m peerlift --help``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from peerlift.maintenance.prior_pool import StoredPool
from peerlift.plans.baseline import save_baseline
from peerlift.plans.monthly_run import (
    REPORT,
    finished_state,
    register_tables,
    run_monthly,
)
from peerlift.quality.comparison import compare_tables, compare_to_baseline
from peerlift.quality.layouts import profile_columns
from peerlift.quality.validation import evaluate_drift, validate_against_production
from peerlift.session import get_session
from peerlift.settings import Settings
from peerlift.sources.extracts import extract_paths, read_extract, take_in
from peerlift.sources.reports import read_report
from peerlift.sources.scratch import store


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        args.run_date, **{name: json.loads(value) for name, value in args.set}
    )


def _intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the extracts as typed tables and profile every column."""
    profile = profile_columns(
        take_in(spark, extract_paths(args.sources, dict(args.source)), args.output)
    )
    profile.orderBy("table_name", "column_name").show(100, truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the nine tables and publish the report."""
    pool = StoredPool(spark, args.prior_pool).read() if args.prior_pool else None
    run = run_monthly(
        spark,
        args.sources,
        args.output,
        _build_settings(args),
        args.dumps,
        pool,
        dict(args.source),
    )
    run.counts.orderBy("kind", "table_name").show(truncate=False)
    if args.peek:
        for name, table in run.tables.items():
            print(name)
            table.show(3)


def _freeze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a finished run as the baseline."""
    save_baseline(spark, args.output, args.baseline, args.note, args.overwrite).show(
        truncate=False
    )


def _remember(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the clinics that a run chose to the prior pool, for the next run to pass over."""
    finished_state(spark, args.output)
    StoredPool(spark, args.prior_pool).add_choices(
        read_report(spark, f"{args.output}/{REPORT}")
    )


def _expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Release the clinics that have rested from the prior pool, judged by the reps' record and the last run."""
    register_tables(spark, args.output)
    actions = read_extract(
        spark,
        extract_paths(args.sources, dict(args.source))["action_summary"],
        "action_summary",
    )
    report = read_report(spark, f"{args.output}/{REPORT}")
    StoredPool(spark, args.prior_pool).expire(
        report, actions.rows, spark.table("next_step"), _build_settings(args)
    )


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what changed since the baseline."""
    report_path = f"{args.output}/{REPORT}"
    results_dir = f"{args.output}/comparison"
    comparison = compare_to_baseline(spark, report_path, args.baseline, results_dir)
    print(f"The report has {comparison.columns}")
    comparison.summary.show(vertical=True)
    comparison.column_diff.show(truncate=False)
    comparison.changed_rows.show(truncate=False, vertical=True)
    if args.tables:
        compare_tables(spark, args.output, args.baseline).orderBy("table_no").show(
            truncate=False
        )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a run against a production export; fails if it has drifted too far."""
    report_path = f"{args.output}/{REPORT}"
    results_dir = f"{args.output}/validation"
    validation = validate_against_production(
        spark, report_path, args.production, results_dir, args.sample_cap
    )
    verdict = store(
        evaluate_drift(validation.summary, validation.label_mix, args.sample_cap),
        results_dir,
        "verdict",
    )
    validation.summary.show(vertical=True)
    validation.label_mix.orderBy("column_name", "label").show(100, truncate=False)
    verdict.show(truncate=False)
    if not validation.columns.same:
        sys.exit(f"The report has {validation.columns}")
    if not verdict.first().trusted:
        sys.exit("The run has drifted too far from production to be trusted")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query a finished run's tables by name."""
    register_tables(spark, args.output)
    spark.sql(args.query).show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="peerlift")
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for action in (
        _intake,
        _run,
        _freeze,
        _remember,
        _expire,
        _compare,
        _validate,
        _sql,
    ):
        parsers[action] = subparsers.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__
        )
        parsers[action].add_argument(
            "--output", required=True, help="the run's output folder"
        )
        parsers[action].set_defaults(action=action)

    repeatable = {"action": "append", "type": _assignment, "default": []}
    for action in (_intake, _run, _expire):
        parsers[action].add_argument(
            "--sources",
            default=".",
            help="the folder with the extracts, as <table>.csv",
        )
        parsers[action].add_argument(
            "--source", **repeatable, metavar="TABLE=PATH", help="an extract elsewhere"
        )
    for action in (_run, _expire):
        parsers[action].add_argument(
            "--run-date", type=date.fromisoformat, default=date.today()
        )
        parsers[action].add_argument(
            "--set", **repeatable, metavar="RULE=VALUE", help="e.g. sample_cap=10"
        )
    parsers[_run].add_argument(
        "--dumps",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="tables as CSV too",
    )
    parsers[_run].add_argument(
        "--peek", action="store_true", help="show three rows of each table"
    )
    parsers[_run].add_argument(
        "--prior-pool", help="a folder with the stored pool of recently chosen clinics"
    )
    for action in (_freeze, _compare):
        parsers[action].add_argument(
            "--baseline", required=True, help="the baseline folder"
        )
    parsers[_freeze].add_argument("--note")
    parsers[_freeze].add_argument(
        "--overwrite", action="store_true", help="replace an existing baseline"
    )
    for action in (_remember, _expire):
        parsers[action].add_argument(
            "--prior-pool", required=True, help="the folder of the stored pool"
        )
    parsers[_compare].add_argument(
        "--tables", action="store_true", help="compare the nine tables too"
    )
    parsers[_validate].add_argument(
        "--production", required=True, help="the production export, as CSV"
    )
    parsers[_validate].add_argument(
        "--sample-cap", type=int, default=Settings.sample_cap
    )
    parsers[_sql].add_argument("query")
    parsers[_sql].add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("peerlift").setLevel(logging.INFO)
    try:
        args.action(get_session(), args)
    except (FileNotFoundError, FileExistsError) as error:
        sys.exit(str(error))


if __name__ == "__main__":
    main()
