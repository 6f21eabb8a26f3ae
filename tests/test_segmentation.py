from __future__ import annotations

from collections import Counter

import pytest

from peerlift.columns import CLINIC_ID, TIER
from peerlift.operators import segmentation, series
from peerlift.operators.windows import NativeWindows
from peerlift.settings import DEFAULT_SETTINGS
from tests.builders import column, make_df, make_sale, table


def compute_run_rates(spark, rows):
    profile = series.build_series_profile(
        table(spark, "sales_spine", rows),
        series.run_year_agg(DEFAULT_SETTINGS.run_month),
    )
    return segmentation.compute_clinic_run_rate(profile)


def sized(spark, tiers, rates):
    clinics = make_df(
        spark,
        id=list(range(len(rates))),
        monthly_sales=rates,
        monthly_volume=rates,
        **{TIER: tiers},
    )
    thresholds = segmentation.with_size_thresholds(
        clinics, DEFAULT_SETTINGS, NativeWindows().percentiles
    )
    return segmentation.assign_size_segments(thresholds, DEFAULT_SETTINGS)


def test_run_rate_is_per_active_month(spark):
    rows = [
        make_sale(clinic, 0, 120, streak=streak)
        for clinic, streak in enumerate([None, 3, 20, 0, -4])
    ]
    assert column(compute_run_rates(spark, rows), "monthly_sales", CLINIC_ID) == [
        10,
        40,
        10,
        None,
        -30,
    ]


def test_active_months_uses_max_streak_from_latest_month_only(spark):
    multi_streak_rows = [
        make_sale(1, 1, 0, streak=9),
        make_sale(1, 0, 0, streak=2),
        make_sale(1, 0, 0, "Joint", streak=3),
        make_sale(1, 0, 0),
    ]
    null_streak_rows = [make_sale(2, 1, 0, streak=4), make_sale(2, 0, 0)]
    out_of_window_rows = [make_sale(3, 11, 0, streak=5)]
    assert column(
        compute_run_rates(
            spark, multi_streak_rows + null_streak_rows + out_of_window_rows
        ),
        "active_months",
        CLINIC_ID,
    ) == [3, 12]


def test_size_thresholds_exclude_outliers(spark):
    clinics = sized(spark, ["A"], [float(rate) for rate in range(101)]).collect()
    assert [
        clinics[0][f"sales_{name}"] for name in segmentation.THRESHOLDS
    ] == pytest.approx([95, 31.02, 56.4, 84.6])
    assert Counter(c.cluster for c in clinics) == {
        "Small": 32,
        "Medium": 25,
        "Large": 28,
        "XLarge": 10,
        "Outliers": 6,
    }


def test_null_rates_get_largest_size_and_unknown_tiers_get_null(spark):
    clinics = sized(spark, ["A", "C", "D", "A"], [None, None, 5.0, 1.0])
    assert column(clinics, "cluster", "id") == ["XLarge", "Large", None, "Outliers"]
    assert column(clinics, "tier_group", "id") == ["A", "C", "C", "A"]


@pytest.mark.parametrize(
    ("rung", "next_rung"),
    [
        (("C", "Small", "Below 25th"), ("C", "Small", "Between 25th-75th")),
        (("B", "Large", "Above 75th"), ("B", "Outliers", "Below 25th")),
        (("C", "Outliers", "Above 75th"), ("B", "Small", "Below 25th")),
        (("B", "Outliers", "Above 75th"), ("A", "Small", "Below 25th")),
        (("A", "Outliers", "Above 75th"), ("A", "Outliers", "Above 75th")),
        (("B", "Outliers", "Outliers"), ("B", "Outliers", "Outliers")),
    ],
)
def test_next_step_segment_transitions(spark, rung, next_rung):
    tier, size, band = ([value] for value in rung)
    bands = {"sales_segment_in_cluster": band, "volume_segment_in_cluster": band}
    row = segmentation.next_step(
        make_df(spark, tier_group=tier, cluster=size, cluster_volume=size, **bands)
    ).first()
    for suffix in ("", "_volume"):
        assert (
            tuple(
                row[f"next_step_{field}{suffix}"]
                for field in ("tier_group", "cluster", "segment")
            )
            == next_rung
        )
