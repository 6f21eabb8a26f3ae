"""Lists and summaries from the Parquet sources in ``data_dir``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from peerlift.columns import CLINIC_ID, MONTH
from peerlift.functions.literals import literal
from peerlift.functions.months import add_months
from peerlift.insights import hindsight, history, market, territories
from peerlift.operators import scoring
from peerlift.operators.series import get_distinct_months
from peerlift.operators.windows import choose_window_strategy_by_size
from peerlift.plans import field_queries, tables
from peerlift.plans.field_plan import FieldPlan
from peerlift.plans.outlook import Facts, Outlook
from peerlift.session import fits_broadcast
from peerlift.settings import DEFAULT_SETTINGS, Settings
from peerlift.sources.tables import Sources


def territory_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the monthly plan per territory for managers."""
    return territories.territory_scorecard(
        FieldPlan.over(spark, data_dir, settings).actions
    )


def territory_workload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each rep's required visits under the contact policy, and the backlog of clinics due a visit."""
    clinics = field_queries.contact_policy(spark, data_dir, settings)
    clinics = clinics.join(Sources.parquet(spark, data_dir).actions, CLINIC_ID)
    return territories.territory_workload(
        scoring.add_action_recency(clinics, settings), settings
    )


def visit_call_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each rep's ranked list of clinics due a visit, with the top item to discuss."""
    plan = FieldPlan.over(spark, data_dir, settings)
    return territories.visit_call_list(
        plan.actions, plan.outlook.sources.directory, plan.outlook.clinic_windows
    )


def win_back_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the items that clinics have stopped buying by prior monthly sales, per territory."""
    outlook = Outlook.over(
        spark, data_dir, settings, Facts.LOSSES | Facts.LAST_PURCHASE
    )
    windows = choose_window_strategy_by_size(spark, outlook.sizes.lost_series)
    actions = outlook.sources.actions
    if not fits_broadcast(spark, outlook.sizes.lost_series):
        # Force a sort-merge join: both sides compress so well that Spark would collect one on the driver to broadcast.
        actions = actions.hint("merge")
    return territories.win_back_list(outlook.baselines, actions, windows)


def peer_group_census(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Query the ``clinic_clusters`` and ``next_step`` views for clinic counts and sales statistics per peer group."""
    plan = FieldPlan(Outlook.over(spark, data_dir, settings, Facts.SEGMENTS))
    for name in ("clinic_clusters", "next_step"):
        tables.TABLES[name](plan).createOrReplaceTempView(name)
    return spark.sql(market.PEER_GROUP_CENSUS_SQL)


def next_rung_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the additional monthly sales each clinic needs to reach its next segment."""
    return market.gap_to_next_segment(
        Outlook.over(spark, data_dir, settings, Facts.RUN_YEAR).segments
    )


def white_space_by_peer_group(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate opportunity per peer group and item, split by buying, lost and never-bought status."""
    outlook = Outlook.over(spark, data_dir, settings, Facts.OPPORTUNITY)
    return market.white_space_by_peer_group(outlook.opportunity, outlook.sized)


def regional_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the twelve-month forecast and last year's sales to territory, district, region and grand total."""
    outlook = Outlook.over(spark, data_dir, settings, Facts.FORECAST)
    return market.regional_forecast(
        outlook.forecast(
            market.with_geography(outlook.targets, outlook.sources.directory)
        )
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clinics acquired, retained, lost and recovered per month and item."""
    return history.status_transitions(Sources.parquet(spark, data_dir).spine)


def action_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare clinic sales in the three months before and after each type of field action."""
    sources = Sources.parquet(spark, data_dir)
    return history.action_lift(sources.spine, sources.activity)


def seasonality_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest blends of peer-group and clinic seasonality against last year's monthly sales."""
    outlook = Outlook.over(
        spark, data_dir, settings, Facts.PEERS | Facts.EARLIER_SEASONS
    )
    return history.seasonality_blend_errors(
        outlook.inputs(
            outlook.grouped.filter("cluster IS NOT NULL AND trailing_sales > 0")
        )
    )


def opportunity_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate opportunity as of a year ago, and check whether the series with an opportunity actually grew."""
    sources = Sources.parquet(spark, data_dir)
    months = get_distinct_months(sources.spine)
    year_ago = add_months(months[-1], -12)
    cutoff = max((month for month in months if month <= year_ago), default=year_ago)
    as_of_sources = sources.with_spine(
        sources.spine.filter(f"{MONTH} <= {literal(cutoff)}")
    )
    as_of_settings = replace(settings, run_date=add_months(cutoff, 1).replace(day=2))
    targets = Outlook(
        as_of_sources, as_of_settings, Facts.OPPORTUNITY | Facts.LABELS
    ).targets
    return hindsight.opportunity_backtest(targets, sources.spine, cutoff)


def plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each rep's delivery of the samples and trainings in each published report, in its scheduled month."""
    sources = Sources.parquet(spark, data_dir)
    return hindsight.plan_adherence(sources.exports, sources.activity)
