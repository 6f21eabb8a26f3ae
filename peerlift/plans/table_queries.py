"""Build and write any of the nine output tables individually from the Parquet sources in ``data_dir``.

Each overwrites the table of the same name in ``output_dir``, or is written to a scratch folder if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlift.plans.field_plan import FieldPlan
from peerlift.plans.outlook import Facts, Outlook
from peerlift.plans.tables import TABLES
from peerlift.settings import DEFAULT_SETTINGS, Settings
from peerlift.sources.scratch import create_scratch_folder, scratch_scope, store


def _build_table(name: str, outlook: Outlook, output_dir: str | None) -> DataFrame:
    target_dir = output_dir or create_scratch_folder(outlook.sources.spine.sparkSession)
    with scratch_scope():
        return store(TABLES[name](FieldPlan(outlook)), target_dir, name)


def clinic_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build table 1: size segments, bands and field activity history for each clinic with recent records."""
    return _build_table(
        "clinic_clusters",
        Outlook.over(spark, data_dir, settings, Facts.SEGMENTS),
        output_dir,
    )


def next_step(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build table 2: each clinic's peer group and next target segment for sales and volume."""
    return _build_table(
        "next_step", Outlook.over(spark, data_dir, settings, Facts.SEGMENTS), output_dir
    )


def clinic_distributions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build table 3: each calendar month's share of a series' sales and volume."""
    return _build_table(
        "clinic_distributions",
        Outlook.over(spark, data_dir, DEFAULT_SETTINGS),
        output_dir,
    )


def cluster_distributions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build table 4: each calendar month's share of sales and volume per peer group and item."""
    return _build_table(
        "cluster_distributions",
        Outlook.over(spark, data_dir, settings, Facts.RUN_YEAR),
        output_dir,
    )


def clinic_opportunity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build table 5: each series' expected monthly sales and opportunity, with the underlying metrics."""
    outlook = Outlook.over(
        spark, data_dir, settings, Facts.OPPORTUNITY | Facts.PRIOR_YEAR | Facts.VOLUMES
    )
    return _build_table("clinic_opportunity", outlook, output_dir)


def forecast_opportunity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build table 6: each series' annual opportunity, allocated across the next twelve months."""
    outlook = Outlook.over(spark, data_dir, settings, Facts.FORECAST | Facts.VOLUMES)
    return _build_table("forecast_opportunity", outlook, output_dir)


def final_opportunity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build table 7: the forecast enriched with territories, action history and prior-year totals."""
    outlook = Outlook.over(spark, data_dir, settings, Facts.FORECAST | Facts.VOLUMES)
    return _build_table("final_opportunity", outlook, output_dir)


def monthly_recommendations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build table 8: the scored, ranked and labelled action for each series in a territory."""
    return _build_table(
        "monthly_recommendations",
        Outlook.over(spark, data_dir, settings, Facts.RECOMMENDATIONS),
        output_dir,
    )


def recommendation_analysis(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build table 9: the 29-column report for sales reps."""
    return _build_table(
        "recommendation_analysis",
        Outlook.over(spark, data_dir, settings, Facts.RECOMMENDATIONS),
        output_dir,
    )
