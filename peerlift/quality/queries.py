"""Audits and report checks on the Parquet tables in ``data_dir``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from peerlift.operators.series import get_latest_month
from peerlift.quality import audits, profiles, validation
from peerlift.quality.profiles import RUN
from peerlift.settings import DEFAULT_SETTINGS, Settings
from peerlift.sources.scratch import create_scratch_folder
from peerlift.sources.tables import Sources


def _load_exports(spark: SparkSession, data_dir: str, *runs: str) -> DataFrame:
    exports = Sources.parquet(spark, data_dir).exports
    return exports.filter(exports[RUN].isin(*runs)) if runs else exports


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinics with more than one tier, name or territory code in the sources."""
    sources = Sources.parquet(spark, data_dir)
    return audits.find_source_conflicts(sources.spine, sources.directory)


def dropped_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinics excluded from the report for having no territory, with their trailing-year sales."""
    sources = Sources.parquet(spark, data_dir)
    return audits.find_dropped_clinics(
        sources.spine, sources.actions, get_latest_month(sources.spine)
    )


def spine_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that violate the spine's grain of one row per month."""
    spine = Sources.parquet(spark, data_dir).spine
    return audits.spine_grain_audit(spine, get_latest_month(spine))


def clinic_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinic months where item sales do not sum to the reported clinic total."""
    return audits.reconcile_clinic_totals(Sources.parquet(spark, data_dir).spine)


def action_record_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged field actions that are not yet reflected in the reps' records."""
    sources = Sources.parquet(spark, data_dir)
    return audits.find_action_record_mismatches(sources.activity, sources.actions)


def grain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row counts and grain of each exported run."""
    return profiles.profile_grain(_load_exports(spark, data_dir))


def report_grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clinics in each exported run that do not have exactly 26 distinct rows ranked 1 to 26."""
    return profiles.find_grain_violations(_load_exports(spark, data_dir))


def cap_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check each territory in each exported run against the sample cap."""
    return profiles.audit_sample_cap(
        _load_exports(spark, data_dir), settings.sample_cap
    )


def opportunity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each exported run's opportunity distribution, treating null and unparseable values as 0."""
    return profiles.profile_opportunity(
        _load_exports(spark, data_dir), junk_as_zero=True
    )


def label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the status, action and classification distributions of the current and production reports."""
    return profiles.label_mix(_load_exports(spark, data_dir))


def top_seller_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per run, how often a clinic's top-ranked recommendation is already its best seller."""
    return profiles.compute_top_seller_rate(_load_exports(spark, data_dir))


def production_drift_verdict(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report, for each check, whether the current run's drift from production is within tolerance."""
    reports = _load_exports(spark, data_dir, "current", "production")
    cap = settings.sample_cap
    return validation.evaluate_drift(
        validation.summarize_runs(reports, cap), profiles.label_mix(reports), cap
    )
