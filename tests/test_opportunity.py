from __future__ import annotations

import itertools
from dataclasses import replace

import pytest

from peerlift.columns import CATEGORY, CLINIC_ID, LOST_STATUSES, SALES, STATUS
from peerlift.functions.frames import derive_columns
from peerlift.operators import forecast, losses, opportunity, seasonality, series
from peerlift.plans import outlook_queries, tables
from peerlift.plans.field_plan import FieldPlan
from peerlift.plans.outlook import Facts, Outlook
from peerlift.settings import DEFAULT_SETTINGS
from tests.builders import AS_OF, ago, column, make_df, make_sale, table, write_tables


def compute_month_shares(spark, rows):
    shares = seasonality.compute_clinic_distributions(
        seasonality.buying_months(table(spark, "sales_spine", rows))
    )
    return column(shares, "clinic_sales_distribution_monthly", "month_number")


def test_shares_are_null_when_sales_sum_to_zero(spark):
    assert (
        compute_month_shares(
            spark,
            [make_sale(1, 0, "0.1"), make_sale(1, 1, "0.2"), make_sale(1, 2, "-0.3")],
        )
        == [None] * 3
    )


def test_shares_aggregate_across_years_and_use_only_buying_rows(spark):
    rows = [
        make_sale(1, 7, 10),
        make_sale(1, 19, 30),
        make_sale(1, 6, 60),
        make_sale(1, 6, 999, status="Lost"),
    ]
    assert compute_month_shares(spark, rows) == [0.4, 0.6]


@pytest.mark.parametrize(
    "ages", [(4, 3, 2, 1, 0), (61, 60, 59, 58, 0), (400, 180, 119, 59, 0)]
)
def test_loss_onset_for_all_short_status_histories(spark, ages):
    status_options = [
        (),
        ("Active",),
        ("Active", "Long term lost", None),
        ("Lost",),
        ("Lost", "Recover"),
    ]
    rows, expected = [], {}
    for clinic, history in enumerate(
        itertools.product(status_options, repeat=len(ages))
    ):
        rows += [
            make_sale(clinic, age, 0, status=s)
            for age, statuses in zip(ages, history, strict=True)
            for s in statuses
        ]
        lost_flags = [
            (age, max(filter(None, s)) in LOST_STATUSES)
            for age, s in zip(ages, history, strict=True)
            if s
        ]
        onsets = [
            age
            for (age, lost), (_, next_lost) in itertools.pairwise(lost_flags)
            if lost and next_lost
        ]
        if onsets:
            expected[clinic] = ago(onsets[0])
    spine = table(spark, "sales_spine", rows)
    profile = series.build_series_profile(
        spine, losses.first_loss_agg(series.get_distinct_months(spine), (5, 15))
    ).collect()
    assert {
        row[CLINIC_ID]: row.lost_start_month for row in profile if row.lost_start_month
    } == expected


def test_baseline_divides_eleven_months_by_twelve_and_distinguishes_zero_from_null(
    spark, tmp_path
):
    lost_rows = [
        make_sale(clinic, age, 0, status="Lost")
        for clinic in (1, 2, 3, 4)
        for age in range(5)
    ]
    pre_loss_rows = [
        make_sale(clinic, age, amount)
        for clinic, amount in ((1, 120), (2, 0), (3, None))
        for age in range(5, 24)
    ]
    baselines = outlook_queries.pre_loss_baseline(
        spark, write_tables(tmp_path, sales_spine=lost_rows + pre_loss_rows)
    )
    assert column(baselines, "lost_monthly_sales", CLINIC_ID) == [110, 0, None]


def test_top_item_gap_drives_opportunity_for_all_items(spark):
    spine = table(
        spark,
        "sales_spine",
        [make_sale(1, 0, 720, "Joint"), make_sale(1, 0, 480, "Renal")],
    )
    benchmarked = derive_columns(
        series.build_series_profile(
            spine,
            series.trailing_year_agg(AS_OF),
            series.month_status_agg(AS_OF, "current_status"),
        ),
        cluster_avg_monthly_sales=f"IF({CATEGORY} = 'Joint', 90D, 110D)",
        cluster_dc_share="cluster_avg_monthly_sales / 200",
        cluster_avg_monthly_volume="0D",
        cluster_dc_share_volume="0D",
        lost_monthly_sales="double(NULL)",
    )
    opportunities = opportunity.estimate_opportunity(
        opportunity.add_peer_gap(benchmarked), SALES, DEFAULT_SETTINGS
    )
    joint, renal = opportunities.sort(CATEGORY).collect()
    assert (joint.sales_gap, renal.sales_gap, renal.new_total_sales) == (30, None, 130)
    assert (joint.opportunity, renal.opportunity) == pytest.approx((18, 31.5))


def test_monthly_opportunity_allocation_depends_on_status(spark):
    inputs = make_df(
        spark,
        **{STATUS: ["Active", "Lost", "Never happened"]},
        new_expected_12_months_sales=[1200.0],
        new_expected_12_months_opportunity=[120.0],
        cluster_sales_distribution_monthly=[0.1],
        clinic_sales_distribution_monthly=[0.3],
        ly_monthly_sales=[30.0],
        new_expected_12_months_volume=[0.0],
        new_expected_12_months_opportunity_volume=[0.0],
        cluster_volume_distribution_monthly=[0.1],
        clinic_volume_distribution_monthly=[0.3],
        ly_monthly_volume=[-5.0],
    )
    equal_weighted = forecast.forecast_opportunity(inputs, DEFAULT_SETTINGS)
    assert column(equal_weighted, "final_monthly_opportunity", STATUS) == pytest.approx(
        [24, 70, 12]
    )
    assert column(equal_weighted, "final_monthly_opportunity_volume", STATUS) == [
        0,
        5,
        0,
    ]
    peer_weighted = forecast.forecast_opportunity(
        inputs, replace(DEFAULT_SETTINGS, peer_season_weight=0.7)
    )
    assert column(peer_weighted, "final_monthly_opportunity", STATUS) == pytest.approx(
        [19.2, 70, 12]
    )


def test_volume_opportunity_matches_sales_opportunity_when_enabled(spark, tmp_path):
    rows = [
        make_sale(c, age, c * (age + 1), volume=c * (age + 1))
        for c in range(1, 30)
        for age in range(12)
    ]
    actions = [
        {CLINIC_ID: c, "ship_to_sales_territory_description": "North"}
        for c in range(1, 30)
    ]
    input_dir = write_tables(tmp_path, sales_spine=rows, action_summary=actions)
    default_outlook = Outlook.over(
        spark, input_dir, DEFAULT_SETTINGS, Facts.RECOMMENDATIONS
    )
    report = tables.recommendation_analysis(
        FieldPlan(
            default_outlook.under(
                replace(DEFAULT_SETTINGS, size_volume_opportunity=True)
            )
        )
    )
    sales_opportunities = column(report, "monthly_opportunity", "clinic_id")
    assert max(sales_opportunities) > 0
    assert (
        column(report, "monthly_opportunity_volume", "clinic_id") == sales_opportunities
    )
