"""Entry points that train and apply each model on the Parquet sources in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlift.columns import CLINIC_ID, PEER_GROUP_KEYS
from peerlift.learning import (
    lapse_risk,
    lookalikes,
    new_items,
    practice_kinds,
    sales_forecast,
    uplift,
)
from peerlift.learning.features import build_product_mixes
from peerlift.plans.outlook import Facts, Outlook
from peerlift.settings import DEFAULT_SETTINGS, Settings
from peerlift.sources.tables import Sources


def lookalike_clinics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each clinic's five most similar clinics by product mix."""
    return lookalikes.find_lookalike_clinics(
        build_product_mixes(Sources.parquet(spark, data_dir).spine)
    )


def mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clinics into five practice types by product mix."""
    return practice_kinds.cluster_product_mixes(
        build_product_mixes(Sources.parquet(spark, data_dir).spine)
    )


def lapse_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buying series' risk of being lost six months later, holding out the last six months."""
    return lapse_risk.lapse_risk(Sources.parquet(spark, data_dir).spine)


def next_month_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' sales one month ahead, holding out the latest month."""
    return sales_forecast.next_month_sales(Sources.parquet(spark, data_dir).spine)


def new_item_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three items that each clinic has never bought, holding out the last six months."""
    return new_items.recommend_new_items(Sources.parquet(spark, data_dir).spine)


def action_uplift_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each clinic's sales uplift from an education or sample action, and select the clinics to target."""
    sources = Sources.parquet(spark, data_dir)
    peer_groups = Outlook(sources, settings, Facts.RUN_YEAR).sized.select(
        CLINIC_ID, *PEER_GROUP_KEYS
    )
    actions = sources.actions.join(peer_groups, CLINIC_ID, "left")
    return uplift.estimate_action_uplift(
        sources.spine, sources.activity, actions, settings
    )
