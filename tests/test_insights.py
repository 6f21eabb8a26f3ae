"""Test each insight query on a dataset of four tier A clinics, small enough to verify by hand.

Monthly sales over two years::

    clinic   Renal   Joint
       1      100    never
       2      100    120 in the first year, then lost
       3       10     90
       4     1000             (an outlier, in no territory)

Clinics 1 to 3 are in the Small segment and average 70 Renal and 30 Joint, so the monthly opportunity is 30 Joint for
clinic 1 and 60 Renal for clinic 3. Clinic 2's pre-loss baseline includes eight months with sales, giving 80 Joint.
"""

from __future__ import annotations

from datetime import date

import pytest

from peerlift.columns import CATEGORY, CLINIC_ID, MONTH, TERRITORY
from peerlift.insights import queries
from tests.builders import (
    AS_OF,
    ago,
    make_export_row,
    to_decimal,
    make_sale,
    write_tables,
)


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    spine = []
    for months_ago in range(24):
        joint = {
            1: (0, "Never happened"),
            2: (120, "Active") if months_ago >= 12 else (0, "Lost"),
            3: (90, "Active"),
        }
        spine += [
            make_sale(clinic, months_ago, renal, streak=11)
            for clinic, renal in {1: 100, 2: 100, 3: 10, 4: 1000}.items()
        ]
        spine += [
            make_sale(clinic, months_ago, sales, "Joint", status, streak=11)
            for clinic, (sales, status) in joint.items()
        ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        sales_spine=spine,
        action_summary=[
            {
                CLINIC_ID: 1,
                TERRITORY: "North",
                "last_visit": date(2026, 8, 30),
                "last_sample": AS_OF,
            },
            {CLINIC_ID: 2, TERRITORY: "North", "last_visit": date(2026, 8, 3)},
            {CLINIC_ID: 3, TERRITORY: "North", "last_visit": date(2026, 7, 4)},
        ],
        clinic_directory=[
            {CLINIC_ID: clinic, "ship_to_sales_region": "East"} for clinic in (1, 2, 2)
        ],
        field_activity=[
            {CLINIC_ID: 2, MONTH: ago(12), "num_visit_calls": to_decimal(1)},
            *(
                {CLINIC_ID: clinic, MONTH: AS_OF, "num_samples": to_decimal(1)}
                for clinic in (1, 1, 3, 4)
            ),
        ],
        report_exports=[
            *[make_export_row(1, has_sample=True, clinic_sales_rep_or_tm="North")] * 2,
            make_export_row(2, has_sample=True, clinic_sales_rep_or_tm="North"),
            make_export_row(3, clinic_sales_rep_or_tm="North"),
        ],
    )


def assert_metrics_equal(df, expected):
    actual = sorted(
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in df.collect()
    )
    assert actual == sorted(expected)


def test_territory_scorecard(spark, market):
    assert_metrics_equal(
        queries.territory_scorecard(spark, market),
        [("North", 3, 2, 1, 1, 170, 140, 80, 0.823529)],
    )


def test_territory_workload(spark, market):
    assert_metrics_equal(
        queries.territory_workload(spark, market), [("North", 3, 6, 9, 3, 2, 1)]
    )


def test_visit_call_list(spark, market):
    calls = queries.visit_call_list(spark, market)
    assert_metrics_equal(
        calls.select(
            "call_rank", CLINIC_ID, "visit_urgency", "visit_score", "lead_category"
        ),
        [(1, 3, 2, 60 * 7 * 2**2, "Renal"), (2, 2, 1, 80, "Joint")],
    )


def test_win_back_list(spark, market):
    assert_metrics_equal(
        queries.win_back_list(spark, market),
        [(2, "Joint", "Feline", "North", "Lost", ago(11), ago(12), 80, 1)],
    )


def test_peer_group_census(spark, market):
    assert_metrics_equal(
        queries.peer_group_census(spark, market),
        [
            ("A", "Small", 3, 0, 100, 100, 100),
            ("A", "Outliers", 1, 0, 1000, 1000, 1000),
        ],
    )


def test_clinic_at_segment_threshold_must_exceed_it(spark, market):
    gaps = queries.next_rung_gap(spark, market).select(
        CLINIC_ID, "target_monthly_sales", "monthly_sales_gap", "must_exceed"
    )
    assert_metrics_equal(gaps, [(clinic, 100, 0, True) for clinic in (1, 2, 3)])


def test_white_space_by_peer_group(spark, market):
    assert_metrics_equal(
        queries.white_space_by_peer_group(spark, market).drop("tier_group", "species"),
        [
            ("Small", "Renal", "buying", 3, 1, 1, 60),
            ("Small", "Joint", "buying", 1, 0.333333, 0, 0),
            ("Small", "Joint", "lost", 1, 0.333333, 1, 80),
            ("Small", "Joint", "never", 1, 0.333333, 1, 30),
            ("Outliers", "Renal", "buying", 1, 1, 0, 0),
        ],
    )


def test_regional_forecast(spark, market):
    forecast = queries.regional_forecast(spark, market).filter(
        "rollup_level IN ('region', 'total')"
    )
    expected_metrics = [
        ("All", 4, 170, 1300),
        ("East", 2, 110, 200),
        ("Unassigned", 2, 60, 1100),
    ]
    assert_metrics_equal(
        forecast.select(
            "forecast_month",
            "ship_to_sales_region",
            "clinics",
            "opportunity",
            "ly_sales",
        ),
        [
            (ago(-months_ahead), *row)
            for months_ahead in range(1, 13)
            for row in expected_metrics
        ],
    )


def test_status_transitions(spark, market):
    transitions = queries.status_transitions(spark, market).filter(
        f"from_status <> to_status OR {MONTH} = '{AS_OF}'"
    )
    assert_metrics_equal(
        transitions.select(MONTH, CATEGORY, "to_status", "clinics", "sales_change"),
        [
            (ago(11), "Joint", "Lost", 1, -120),
            (AS_OF, "Renal", "Active", 4, 0),
            *(
                (AS_OF, "Joint", status, 1, 0)
                for status in ("Active", "Lost", "Never happened")
            ),
        ],
    )


def test_action_lift(spark, market):
    assert_metrics_equal(
        queries.action_lift(spark, market),
        [("visit", ago(12), 1, 0, 660, 300, 0.454545)],
    )


def test_flat_seasonality_has_zero_backtest_error_for_all_blend_weights(spark, market):
    assert_metrics_equal(
        queries.seasonality_backtest(spark, market),
        [("A", pct, 5, 15_600, 0, 0) for pct in range(0, 101, 25)],
    )


def test_opportunity_backtest(spark, market):
    """A year ago only clinics 1 and 3 were Small, each with a monthly opportunity of 45 in the other's main item."""
    assert_metrics_equal(
        queries.opportunity_backtest(spark, market),
        [
            ("A", "buying", False, 5, 0, 16_920, 15_480, 16_920, 0, 1440, 1440),
            ("A", "buying", True, 1, 0, 120, 120, 660, 540, 540, 0),
            ("A", "never", True, 1, 0, 0, 0, 540, 540, 540, 0),
        ],
    )


def test_opportunity_backtest_is_empty_without_prior_year_data(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, sales_spine=[make_sale(1, 0, 5), make_sale(1, 11, 5)]
    )
    assert queries.opportunity_backtest(spark, input_dir).isEmpty()


def test_plan_adherence(spark, market):
    assert_metrics_equal(
        queries.plan_adherence(spark, market).drop("run_label", "scheduled_month"),
        [("North", "sample", 3, 2, 1, 1, 50), ("North", "education", 3, 0, 0, 0, None)],
    )
