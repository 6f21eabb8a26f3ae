"""Test the physical plan properties that queries need to scale to a large spine."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from peerlift.columns import CLINIC_ID, ITEM_KEYS, PEER_GROUP_KEYS
from peerlift.operators import losses, seasonality, series
from peerlift.plans import outlook_queries, tables
from peerlift.plans.field_plan import FieldPlan
from peerlift.plans.outlook import Outlook
from peerlift.settings import DEFAULT_SETTINGS
from peerlift.sources import scratch
from peerlift.sources.scratch import store
from peerlift.sources.tables import Sources
from tests.builders import AS_OF, table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_pushes_down_month_filter_and_prunes_columns(spark, awkward, plan_of):
    plan = plan_of(outlook_queries.top_item(spark, awkward), "formatted")
    assert "GreaterThanOrEqual(invoice_month,2025-09-01)" in plan
    assert "volume" not in re.search("ReadSchema: .*", plan)[0]


def test_aggregations_share_one_scan_and_hash_aggregate_before_shuffle(
    spark, awkward, plan_of
):
    spine = Sources.parquet(spark, awkward).spine
    aggs = [
        series.run_year_agg(AS_OF),
        series.latest_labels_agg(),
        losses.first_loss_agg([AS_OF], (5, 15)),
    ]
    plan = plan_of(
        series.build_series_profile(
            spine, *aggs, seasonality.single_season_agg(AS_OF, 8)
        )
    )
    assert plan.count("FileScan") == 1
    assert re.findall(r"\w+Aggregate", plan.rpartition("Exchange")[2]) == [
        "HashAggregate"
    ]


def test_table_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, awkward, plan_of
):
    field_plan = FieldPlan(Outlook.over(spark, awkward, DEFAULT_SETTINGS))
    for build in tables.TABLES.values():
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop|SinglePartition",
            plan_of(build(field_plan)),
        )


def test_thresholds_and_seasonal_sums_are_computed_once_per_run(
    spark, awkward, plan_of, monkeypatch
):
    plans = []

    def store_spy(df, *args):
        plans.append(plan_of(df))
        return store(df, *args)

    monkeypatch.setattr(scratch, "store", store_spy)
    field_plan = FieldPlan(
        Outlook(Sources.parquet(spark, awkward), DEFAULT_SETTINGS, store_steps=True)
    )
    plans += [plan_of(build(field_plan)) for build in tables.TABLES.values()]
    shuffles = Counter(
        re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\)",
            re.sub(r"#\d+L?", "", "".join(plans)),
        )
    )
    assert shuffles["pool"] == 1
    for group_keys in ([CLINIC_ID], PEER_GROUP_KEYS):
        assert shuffles[", ".join([*group_keys, *ITEM_KEYS, "month_number"])] == 1


def test_forecast_months_are_never_shuffled(spark, awkward, plan_of):
    plan = plan_of(
        tables.final_opportunity(
            FieldPlan(Outlook.over(spark, awkward, DEFAULT_SETTINGS))
        )
    )
    assert "Exchange" not in plan.partition("Generate explode")[0]
    assert not re.search(r"hashpartitioning\(pool#\d+, \d", plan)
