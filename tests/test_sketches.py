"""Test that approximate results stay within their stated error bounds."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest

from peerlift.columns import (
    CLINIC_ID,
    ITEM_KEYS,
    MONTH,
    SALES,
    SERIES_KEYS,
    TERRITORY,
    TIER,
)
from peerlift.functions.months import months_between
from peerlift.operators import scoring, segmentation, sketches
from peerlift.operators.windows import NativeWindows
from peerlift.plans import field_queries, outlook_queries
from peerlift.settings import DEFAULT_SETTINGS
from tests.builders import make_df, read_rows
from tests.support import records

SCORE_COLUMNS = [*scoring.PERCENTILE_FEATURES, "base_score"]


def test_approx_thresholds_are_within_rank_error_bound(spark):
    rates = np.concatenate(
        [np.zeros(9_000), np.random.default_rng(1).lognormal(5, 1, 51_000)]
    )
    clinics = make_df(
        spark, monthly_sales=list(rates), monthly_volume=list(rates), **{TIER: ["B"]}
    ).repartition(4)
    estimated = segmentation.with_size_thresholds(
        clinics, DEFAULT_SETTINGS, sketches.approx_percentiles
    )
    thresholds = {
        (row.pool, row.measure): row
        for row in segmentation.build_threshold_table(
            estimated, DEFAULT_SETTINGS
        ).collect()
    }
    actual = thresholds["AB", "sales"]
    for name, quantile in zip(
        segmentation.THRESHOLDS, (0.95, 0.33, 0.6, 0.9), strict=True
    ):
        values = rates if name == "outlier_cut" else rates[rates < actual.outlier_cut]
        assert (
            np.quantile(values, quantile - 0.001)
            <= actual[name]
            <= np.quantile(values, quantile + 0.001)
        )
    assert (
        actual.clinics,
        thresholds["C", "sales"].clinics,
        thresholds["C", "sales"].outlier_cut,
    ) == (60_000, 0, None)


def test_approx_thresholds_are_non_decreasing(spark, awkward):
    rows = outlook_queries.approx_size_thresholds(spark, awkward).collect()
    assert len(rows) == 4
    for row in rows:
        thresholds = [
            row.small_max,
            row.medium_max,
            *([row.large_max] if row.pool == "AB" else []),
            row.outlier_cut,
        ]
        assert thresholds == sorted(thresholds)


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_approx_percentile_scores_are_accurate_and_monotonic_in_large_tied_groups(
    spark, request, capsys, may_broadcast
):
    if not may_broadcast:
        request.getfixturevalue("tight_limits")
    features = spark.range(30_000).selectExpr(
        f"id AS {CLINIC_ID}",
        *(f"'x' AS {key}" for key in ITEM_KEYS),
        f"IF(id % 7 = 0, NULL, 'Desk') AS {TERRITORY}",
        "IF(id < 3, 'A', 'B') AS tier_group",
        "IF(id % 3 = 0, 0D, sin(id)) AS expected_6m",
        "double(id) AS growth_pct",
        "0D AS trend_pct",
        "IF(id % 1000 = 1, 100D, 0D) AS pct_new_prod",
    )
    exact = (
        scoring.percentile_score(features, NativeWindows()).sort(CLINIC_ID).toPandas()
    )
    scores = sketches.approx_percentile_score(features)
    scores.explain()
    assert (
        bool(re.search("Sort|Window|Exchange hash", capsys.readouterr().out))
        != may_broadcast
    )
    estimated = (
        scores.sort(CLINIC_ID).toPandas().assign(expected_6m=exact["expected_6m"])
    )
    for name in SCORE_COLUMNS:
        assert (estimated[name] - exact[name]).abs().max() <= 0.5
    for _, group in estimated.groupby(scoring.SCORE_GROUP, dropna=False):
        assert group.sort_values("expected_6m")[
            "pct_opportunity"
        ].is_monotonic_increasing


def test_approx_percentile_scores_on_edge_case_tables(spark, awkward, awkward_sql):
    exact = awkward_sql.result("percentile_score").sort_by(
        [(key, "ascending") for key in SERIES_KEYS]
    )
    estimated = field_queries.approx_percentile_score(spark, awkward).sort(*SERIES_KEYS)
    for actual, expected in zip(records(estimated), records(exact), strict=True):
        assert actual == expected | {
            name: pytest.approx(expected[name], abs=0.5) for name in SCORE_COLUMNS
        }


def test_approx_buyer_counts_are_within_tolerance(spark, awkward):
    def get_item_key(row):
        return [row[col_name] for col_name in ITEM_KEYS]

    spine = sorted(read_rows(awkward, "sales_spine"), key=get_item_key)
    by_item = {
        tuple(key): list(rows) for key, rows in itertools.groupby(spine, get_item_key)
    }
    estimates = outlook_queries.approx_item_penetration(spark, awkward).collect()
    assert len(estimates) == len({(*get_item_key(row), row[MONTH]) for row in spine})
    for estimate in estimates:
        rows = by_item[tuple(get_item_key(estimate))]
        assert estimate.sales == sum(
            row[SALES.source] or 0 for row in rows if row[MONTH] == estimate[MONTH]
        )
        for name, months in (("buyers_month", 1), ("buyers_12m", 12)):
            window_rows = [
                row
                for row in rows
                if 0 <= months_between(row[MONTH], estimate[MONTH]) < months
            ]
            buyer_count = len(
                {row[CLINIC_ID] for row in window_rows if (row[SALES.source] or 0) > 0}
            )
            assert estimate[name] == pytest.approx(buyer_count, rel=0.05)
