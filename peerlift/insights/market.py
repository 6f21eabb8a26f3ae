"""Opportunity breakdowns by peer group, item and geography."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from peerlift.columns import CLINIC_ID, ITEM_KEYS, PEER_GROUP_KEYS, TERRITORY_CODE
from peerlift.functions.frames import aggregate, derive_columns
from peerlift.functions.literals import case_when
from peerlift.functions.numbers import stable_sum
from peerlift.functions.statuses import status_group
from peerlift.operators.segmentation import LOW_BAND, MIDDLE_BAND, OUTLIERS

GEOGRAPHY_COLUMNS = ["ship_to_sales_region", "ship_to_sales_district", TERRITORY_CODE]

# Analyst query over the registered tables next_step and clinic_clusters.
PEER_GROUP_CENSUS_SQL = """
SELECT n.tier_group,
       coalesce(n.cluster, 'Unsegmented') AS cluster,
       count(*) AS clinics,
       count_if(n.next_step_cluster IS DISTINCT FROM n.cluster) AS ready_to_move,
       min(c.avg_monthly_sales) AS min_monthly_sales,
       avg(c.avg_monthly_sales) AS mean_monthly_sales,
       max(c.avg_monthly_sales) AS max_monthly_sales
FROM next_step n JOIN clinic_clusters c USING (ship_to_account_number)
GROUP BY n.tier_group, n.cluster
"""


def white_space_by_peer_group(opportunity: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate clinic counts and opportunity by peer group, item and status group."""
    segmented = opportunity.filter("is_sized AND cluster IS NOT NULL")
    keys = [*PEER_GROUP_KEYS, *ITEM_KEYS, "status_group"]
    totals = aggregate(
        derive_columns(segmented, status_group=status_group("current_status")),
        keys,
        clinics="count(*)",
        clinics_with_opportunity="count_if(opportunity > 0)",
        positive_opportunity=stable_sum("greatest(opportunity, 0D)"),
    )
    # Safe to broadcast: at most three tier groups with five size clusters each.
    group_sizes = broadcast(aggregate(segments, PEER_GROUP_KEYS, members="count(*)"))
    return totals.join(group_sizes, PEER_GROUP_KEYS).selectExpr(
        *keys,
        "clinics",
        "clinics / members AS clinic_share",
        "clinics_with_opportunity",
        "positive_opportunity",
    )


def gap_to_next_segment(segments: DataFrame) -> DataFrame:
    """Compute the monthly sales threshold for each clinic's next segment, and the gap to it.

    Thresholds are treated as fixed. Outliers and clinics with a null cluster or monthly sales are excluded.
    A clinic exactly on a threshold stays in the lower segment, so ``must_exceed`` is true except for the
    outlier cutoff, which is inclusive.
    """
    size_limit = case_when(
        "cluster",
        {"Small": "sales_small_max", "Medium": "sales_medium_max"},
        "sales_outlier_cut",
    )
    band_limits = {LOW_BAND: "sales_quartiles[0]", MIDDLE_BAND: "sales_quartiles[1]"}
    return segments.filter(
        f"cluster <> '{OUTLIERS}' AND monthly_sales IS NOT NULL"
    ).selectExpr(
        CLINIC_ID,
        *PEER_GROUP_KEYS,
        "sales_segment_in_cluster",
        "next_step_cluster",
        "next_step_segment",
        "monthly_sales",
        f"{case_when('sales_segment_in_cluster', band_limits, size_limit)} AS target_monthly_sales",
        "greatest(target_monthly_sales - monthly_sales, 0D) AS monthly_sales_gap",
        f"next_step_cluster <> '{OUTLIERS}' AS must_exceed",
    )


def with_geography(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add region, district and territory code from a single directory row per clinic, chosen by max struct."""
    geography = aggregate(
        directory,
        [CLINIC_ID],
        place=f"max(struct({', '.join(reversed(GEOGRAPHY_COLUMNS))}))",
    )
    joined = df.join(geography, CLINIC_ID, "left")
    return derive_columns(
        joined,
        {name: f"coalesce(place.{name}, 'Unassigned')" for name in GEOGRAPHY_COLUMNS},
    ).drop("place")


def regional_forecast(forecast: DataFrame) -> DataFrame:
    """Roll up a forecast with geography columns to territory, district, region and grand total."""
    clinics = aggregate(
        forecast,
        [CLINIC_ID, "forecast_month", *GEOGRAPHY_COLUMNS],
        opportunity="sum(final_monthly_opportunity)",
        ly_sales="sum(ly_exact_sales)",
    )
    levels = [
        ["forecast_month", *GEOGRAPHY_COLUMNS[:depth]]
        for depth in range(len(GEOGRAPHY_COLUMNS) + 1)
    ]
    totals = clinics.groupingSets(levels, "forecast_month", *GEOGRAPHY_COLUMNS).agg(
        expr("count(*) AS clinics"),
        expr("sum(opportunity) AS opportunity"),
        expr("coalesce(double(sum(ly_sales)), 0D) AS ly_sales"),
    )
    depth = " + ".join(f"int({name} IS NOT NULL)" for name in GEOGRAPHY_COLUMNS)
    return totals.selectExpr(
        "forecast_month",
        f"elt(1 + {depth}, 'total', 'region', 'district', 'territory') AS rollup_level",
        *(f"coalesce({name}, 'All') AS {name}" for name in GEOGRAPHY_COLUMNS),
        "clinics",
        "opportunity",
        "ly_sales",
    )
