"""Queries for each segmentation, opportunity sizing and forecasting step, using the sources in ``data_dir``.

Use these to trace how a clinic's metrics were computed without running the downstream steps.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from peerlift.columns import (
    CLINIC_ID,
    CLINIC_STATUS,
    PEER_GROUP_KEYS,
    SERIES_KEYS,
    STATUS,
    TIER,
)
from peerlift.operators import (
    forecast,
    losses,
    opportunity,
    segmentation,
    series,
    sketches,
)
from peerlift.plans.outlook import BAND_COLUMNS, Facts, Outlook
from peerlift.plans.tables import (
    GAP_COLUMNS,
    MIX_COLUMNS,
    SEASON_SHARE_COLUMNS,
    expand_measure_columns,
)
from peerlift.settings import DEFAULT_SETTINGS, Settings
from peerlift.sources.tables import Sources


def _load_trailing_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    spine = Sources.parquet(spark, data_dir).spine
    return series.build_series_profile(
        spine, series.trailing_year_agg(series.get_latest_month(spine))
    )


def clinic_run_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each clinic's sales and volume per active month in the year up to the run month."""
    profile = series.build_series_profile(
        Sources.parquet(spark, data_dir).spine, series.run_year_agg(settings.run_month)
    )
    return segmentation.compute_clinic_run_rate(profile)


def size_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each tier pool's exact outlier cutoff and size thresholds for sales and volume."""
    thresholds = Outlook.over(spark, data_dir, settings, Facts.SEGMENTS).thresholds
    return segmentation.build_threshold_table(thresholds, settings).drop("clinics")


def approx_size_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate ``size_thresholds`` with quantile sketches, including the clinic count for each row."""
    run_rates = Outlook.over(spark, data_dir, settings, Facts.SEGMENTS).rates
    thresholds = segmentation.with_size_thresholds(
        run_rates, settings, sketches.approx_percentiles
    )
    return segmentation.build_threshold_table(thresholds, settings)


def size_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each clinic's size segment within its tier pool, by sales and by volume."""
    return Outlook.over(spark, data_dir, settings, Facts.SEGMENTS).sized.selectExpr(
        CLINIC_ID,
        TIER,
        *expand_measure_columns("monthly_{m}"),
        "cluster AS sales_segment",
        "cluster_volume",
    )


def assortment_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each clinic's category assortment as narrow or broad relative to its size segment."""
    return Outlook.over(spark, data_dir, settings, Facts.SEGMENTS).labelled.selectExpr(
        CLINIC_ID,
        "cluster AS sales_segment",
        "num_disease_categories",
        "p25_dc",
        "assortment_segment",
        "working_label",
    )


def in_cluster_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each clinic's band within its cluster: bottom quartile, middle 50% or top quartile."""
    return Outlook.over(spark, data_dir, settings, Facts.SEGMENTS).segments.selectExpr(
        CLINIC_ID, "working_label", *BAND_COLUMNS
    )


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's visit, education, sample and price reduction totals, with the latest month of each."""
    return segmentation.summarize_activity(Sources.parquet(spark, data_dir).activity)


def series_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' trailing-year monthly average and its share of the clinic total."""
    return opportunity.add_series_mix(
        _load_trailing_year_profile(spark, data_dir)
    ).selectExpr(*SERIES_KEYS, *MIX_COLUMNS)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's share of its clinic's trailing-year sales, as shown to sales reps."""
    return opportunity.add_category_share(
        opportunity.add_series_mix(_load_trailing_year_profile(spark, data_dir))
    ).selectExpr(
        *SERIES_KEYS,
        "trailing_sales AS dc_last_12m_sales",
        "clinic_trailing_sales AS clinic_last_12m_sales",
        "dc_share_pct",
    )


def top_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's best-selling item over the trailing year."""
    return opportunity.get_top_item(_load_trailing_year_profile(spark, data_dir))


def peer_benchmark(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a typical clinic's sales and volume for each peer group and item."""
    return Outlook.over(
        spark, data_dir, settings, Facts.PEERS | Facts.VOLUMES
    ).benchmark


def lost_onset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the start month of the first sustained loss for each clinic and item that has one."""
    spine = Sources.parquet(spark, data_dir).spine
    loss_agg = losses.first_loss_agg(
        series.get_distinct_months(spine), settings.baseline_months_before_loss
    )
    return (
        series.build_series_profile(spine, loss_agg)
        .filter("lost_start_month IS NOT NULL")
        .selectExpr(*SERIES_KEYS, "lost_start_month")
    )


def pre_loss_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each lost series' baseline monthly sales and volume before its decline."""
    lost_series = Outlook.over(
        spark, data_dir, settings, Facts.LOSSES
    ).baselines.filter("baseline_rows")
    return lost_series.selectExpr(
        *SERIES_KEYS, "lost_start_month", *expand_measure_columns("lost_monthly_{m}")
    )


def yoy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' prior-year monthly average and year-over-year trend."""
    spine = Sources.parquet(spark, data_dir).spine
    as_of = series.get_latest_month(spine)
    profile = series.build_series_profile(
        spine, series.trailing_year_agg(as_of), series.prior_year_agg(as_of)
    ).filter("in_trailing")
    return opportunity.add_yoy_trend(profile).selectExpr(
        *SERIES_KEYS, *expand_measure_columns("ly_monthly_{m}", "trend_pct{m.suffix}")
    )


def peer_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sales gap to peers for each clinic's top item, with the clinic's potential total and shares."""
    return (
        Outlook.over(spark, data_dir, settings, Facts.PEERS)
        .gaps.filter("is_sized")
        .selectExpr(*SERIES_KEYS, *GAP_COLUMNS)
    )


def expected_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each series' expected monthly sales and which of the four sizing rules applied."""
    sized_series = Outlook.over(
        spark, data_dir, settings, Facts.OPPORTUNITY
    ).opportunity.filter("is_sized")
    return sized_series.selectExpr(
        *SERIES_KEYS,
        "sales_basis AS sizing_rule",
        "clinic_avg_monthly_sales",
        "new_expected_monthly_sales",
        "opportunity",
    )


def volume_opportunity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each series' volume opportunity in pounds, using the same sizing rules as for sales."""
    outlook = Outlook.over(
        spark,
        data_dir,
        replace(settings, size_volume_opportunity=True),
        Facts.OPPORTUNITY,
    )
    volume_columns = [
        "clinic_avg_monthly_volume",
        "new_expected_monthly_volume",
        "opportunity_volume",
    ]
    sized_series = outlook.opportunity.filter("is_sized")
    return sized_series.selectExpr(
        *SERIES_KEYS, *PEER_GROUP_KEYS, f"current_status AS {STATUS}", *volume_columns
    )


def forecast_scaffold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return twelve forecast months for every series in the history, with its peer group and latest statuses."""
    outlook = Outlook.over(spark, data_dir, settings, Facts.SEGMENTS | Facts.LABELS)
    return forecast.build_forecast_scaffold(
        outlook.with_segments(outlook.grouped), outlook.as_of
    ).selectExpr(
        *SERIES_KEYS,
        "forecast_month",
        "month_number",
        TIER,
        CLINIC_STATUS,
        STATUS,
        *PEER_GROUP_KEYS,
        *BAND_COLUMNS,
    )


def annual_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each series' expected sales, volume and opportunity for the next twelve months."""
    return Outlook.over(
        spark, data_dir, settings, Facts.OPPORTUNITY | Facts.VOLUMES
    ).targets.selectExpr(
        *SERIES_KEYS,
        "new_expected_12_months_sales",
        "new_expected_12_months_opportunity",
        "clinic_avg_monthly_sales",
        "new_expected_12_months_volume",
        "new_expected_12_months_opportunity_volume",
        "clinic_avg_monthly_volume",
    )


def forecast_inputs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return peer and clinic seasonal shares and prior-year amounts for each series and forecast month."""
    outlook = Outlook.over(
        spark, data_dir, settings, Facts.RUN_YEAR | Facts.ALL_SEASONS
    )
    monthly_inputs = outlook.inputs(outlook.grouped)
    return monthly_inputs.selectExpr(
        *SERIES_KEYS,
        "forecast_month",
        *SEASON_SHARE_COLUMNS,
        *expand_measure_columns("ly_monthly_{m}"),
    )


def approx_item_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct clinics buying each item, per month and over its trailing year."""
    return sketches.approx_item_penetration(Sources.parquet(spark, data_dir).spine)
