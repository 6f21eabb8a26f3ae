"""Test pre-loss baselines when the number of lost series exceeds the broadcast limit."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from peerlift.insights.queries import win_back_list
from peerlift.operators.key_filter import KeyFilter
from peerlift.plans.outlook import Facts, Outlook
from peerlift.plans.outlook_queries import pre_loss_baseline
from peerlift.session import MAX_BROADCAST_ROWS_KEY
from peerlift.settings import DEFAULT_SETTINGS
from tests.builders import column
from tests.support import assert_same_rows, configured


@pytest.mark.parametrize(("limit", "most_in_doubt"), [("500000", 1200), ("0", 20_000)])
def test_key_filter_preserves_all_rows_and_has_no_false_negatives(
    spark, limit, most_in_doubt
):
    with configured(spark, {MAX_BROADCAST_ROWS_KEY: limit}):
        key_filter = KeyFilter.of(
            spark.range(0, 20_000, 20).selectExpr("int(id) AS id"), 1000
        )
    candidate_ids, unmatched_ids = (
        column(df, "id") for df in key_filter.split(spark.range(20_000))
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert (
        set(range(0, 20_000, 20)) <= set(candidate_ids)
        and len(candidate_ids) <= most_in_doubt
    )


def assert_no_series_is_broadcast(spark, query, input_dir, reference, plans_to):
    with configured(spark, {MAX_BROADCAST_ROWS_KEY: "30"}):
        result = query(spark, input_dir)
    assert not re.search(
        r"BroadcastHashJoin \[ship_to_account_number, disease_category",
        plans_to(result),
    )
    assert_same_rows(result, reference.result(query.__name__))


def test_baselines_do_not_broadcast_series_regardless_of_file_size(
    spark, awkward, awkward_sql, plans_to
):
    assert_no_series_is_broadcast(
        spark, pre_loss_baseline, awkward, awkward_sql, plans_to
    )


def test_win_back_list_does_not_broadcast_series(spark, awkward, awkward_sql, plans_to):
    assert_no_series_is_broadcast(spark, win_back_list, awkward, awkward_sql, plans_to)


def test_large_win_back_list_joins_territories_without_broadcast(
    spark, awkward, plans_to
):
    with configured(spark, {MAX_BROADCAST_ROWS_KEY: "30"}):
        result = win_back_list(spark, awkward)
    assert "BroadcastHashJoin [ship_to_account_number" not in plans_to(result)


@pytest.mark.parametrize("limit", ["500000", "30"])
def test_spine_is_rescanned_only_when_baseline_settings_change(
    spark, awkward, plans_to, limit
):
    with configured(
        spark,
        {MAX_BROADCAST_ROWS_KEY: limit, "spark.sql.maxMetadataStringLength": "2000"},
    ):
        outlook = Outlook.over(spark, awkward, DEFAULT_SETTINGS, Facts.LOSSES)
        assert "sales_spine.parquet" in plans_to(outlook.baselines)
        assert "sales_spine.parquet" not in plans_to(
            outlook.under(replace(DEFAULT_SETTINGS, sample_cap=10)).baselines
        )
        new_window_outlook = outlook.under(
            replace(DEFAULT_SETTINGS, baseline_months_before_loss=(2, 6))
        )
        assert "sales_spine.parquet" in plans_to(new_window_outlook.baselines)
