"""Tests for queries on a spine whose series count per scan task exceeds the task row limit."""

from __future__ import annotations

import re

import pytest

from peerlift.columns import CLINIC_ID, SERIES_KEYS
from peerlift.functions.months import add_months
from peerlift.insights import queries as insights
from peerlift.learning import queries as learning
from peerlift.learning.features import series_history
from peerlift.operators import condensing
from peerlift.operators.condensing import aggregate_spine
from peerlift.operators.scoring import PERCENTILE_FEATURES
from peerlift.plans import field_queries, outlook_queries, table_queries
from peerlift.quality import queries as quality
from peerlift.session import MAX_BROADCAST_ROWS_KEY, MAX_TASK_ROWS_KEY
from tests.builders import AS_OF, make_sale, table
from tests.support import assert_same_rows, configured, records

CLINIC_REPARTITION_PATTERN = re.compile(
    rf"hashpartitioning\({CLINIC_ID}, (\d+)\), REPARTITION_BY_NUM"
)


@pytest.fixture
def dealt(spark, awkward, plans_to):
    """Return a query runner that lowers the task row limit and asserts the spine is repartitioned by clinic."""

    def run_query(query):
        with configured(spark, {MAX_TASK_ROWS_KEY: "200"}):
            result = query(spark, awkward)
        assert CLINIC_REPARTITION_PATTERN.search(plans_to(result))
        return result

    return run_query


@pytest.mark.parametrize(
    ("clinic", "rows", "tasks"),
    [
        ("id % 2000", 8000, ["8"]),
        ("IF(id % 3 = 0, -1, nullif(id % 4000, 7))", 16_000, ["16"]),
        ("id div 24", 16_000, []),
    ],
)
def test_partition_count_scales_with_rows_unless_partial_aggregation_suffices(
    spark, plans_to, clinic, rows, tasks
):
    spine = spark.range(0, rows, 1, 2).selectExpr(f"{clinic} AS {CLINIC_ID}")
    with configured(spark, {MAX_TASK_ROWS_KEY: "500"}):
        counts = aggregate_spine(spine, [CLINIC_ID], {"count": "count(*)"})
    assert CLINIC_REPARTITION_PATTERN.findall(plans_to(counts)) == tasks
    assert_same_rows(counts, spine.groupBy(CLINIC_ID).count())


def test_annual_targets(dealt, awkward_sql):
    assert_same_rows(
        dealt(outlook_queries.annual_targets), awkward_sql.result("annual_targets")
    )


def test_expected_sales(dealt, awkward_sql):
    assert_same_rows(
        dealt(outlook_queries.expected_sales), awkward_sql.result("expected_sales")
    )


def test_volume_opportunity(dealt, awkward_sql):
    assert_same_rows(
        dealt(outlook_queries.volume_opportunity),
        awkward_sql.result("volume_opportunity"),
    )


def test_white_space_by_peer_group(dealt, awkward_sql):
    assert_same_rows(
        dealt(insights.white_space_by_peer_group),
        awkward_sql.result("white_space_by_peer_group"),
    )


def test_lapse_risk_model(spark, awkward, dealt):
    assert_same_rows(
        dealt(learning.lapse_risk_model), learning.lapse_risk_model(spark, awkward)
    )


def test_spine_grain_audit(dealt, awkward_sql):
    assert_same_rows(
        dealt(quality.spine_grain_audit), awkward_sql.result("spine_grain_audit")
    )


def test_forecast_opportunity(dealt, awkward_sql):
    assert_same_rows(
        dealt(table_queries.forecast_opportunity),
        awkward_sql.result("forecast_opportunity"),
    )


def test_next_month_sales_model(spark, awkward, dealt):
    assert_same_rows(
        dealt(learning.next_month_sales_model),
        learning.next_month_sales_model(spark, awkward),
    )


def test_final_opportunity(dealt, awkward_sql):
    assert_same_rows(
        dealt(table_queries.final_opportunity), awkward_sql.result("final_opportunity")
    )


def test_approx_percentile_score(dealt, awkward_sql):
    estimated = records(dealt(field_queries.approx_percentile_score))
    exact = {
        tuple(row[key] for key in SERIES_KEYS): row
        for row in records(awkward_sql.result("percentile_score"))
    }
    assert len(estimated) == len(exact)
    for row in estimated:
        assert all(
            abs(row[name] - exact[tuple(row[key] for key in SERIES_KEYS)][name]) <= 0.5
            for name in PERCENTILE_FEATURES
        )


def test_score_features(dealt, awkward_sql):
    assert_same_rows(
        dealt(field_queries.score_features), awkward_sql.result("score_features")
    )


def test_opportunity_ranks(dealt, awkward_sql):
    assert_same_rows(
        dealt(field_queries.opportunity_ranks), awkward_sql.result("opportunity_ranks")
    )


@pytest.mark.parametrize(
    ("limit", "shuffled"),
    [("500000", f"{CLINIC_ID}, _code"), ("5", f"{CLINIC_ID}, tier, status")],
)
def test_strings_are_dictionary_encoded_for_shuffle_within_broadcast_limit(
    spark, capsys, limit, shuffled
):
    strings_expr = "array('a', 'A', 'a ', '', NULL)"
    spine = spark.range(0, 8000, 1, 2).selectExpr(
        f"id % 999 AS {CLINIC_ID}",
        f"{strings_expr}[int(id % 5)] AS tier",
        f"{strings_expr}[int(id div 5 % 5)] AS status",
    )
    with configured(spark, {MAX_TASK_ROWS_KEY: "500", MAX_BROADCAST_ROWS_KEY: limit}):
        counts = aggregate_spine(spine, spine.columns, {"count": "count(*)"})
    counts.explain("formatted")
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan) == [shuffled]
    assert_same_rows(counts, spine.groupBy(spine.columns).count())


def test_repartitioned_series_history_skips_monthly_hash_aggregation(spark, plans_to):
    monthly_sales = [(0, 5), (0, 5), (0, -3), (1, None), (2, 7), (2, None)]
    spine = table(
        spark,
        "sales_spine",
        [make_sale(clinic, *sale) for sale in monthly_sales for clinic in range(200)],
    )
    expected = series_history(spine, add_months(AS_OF, -3), add_months(AS_OF, 3))
    with configured(spark, {MAX_TASK_ROWS_KEY: "100"}):
        history = series_history(spine, add_months(AS_OF, -3), add_months(AS_OF, 3))
    plan = plans_to(history)
    assert CLINIC_REPARTITION_PATTERN.search(plan) and "sum(" not in plan
    assert_same_rows(history, expected)


@pytest.mark.parametrize(
    ("clinics", "is_dealt"), [(1, False), (30_000, False), (50_000, True)]
)
def test_plan_selection_estimates_cardinality_from_sampled_hashes(
    spark, plans_to, monkeypatch, clinics, is_dealt
):
    row_counts = []
    original_aggregate = condensing.aggregate

    def aggregate_spy(df, keys, *args, **kwargs):
        if keys == ["_task"]:
            row_counts.append(df.count())
        return original_aggregate(df, keys, *args, **kwargs)

    monkeypatch.setattr(condensing, "aggregate", aggregate_spy)
    spine = spark.range(0, 200_000, 1, 2).selectExpr(f"id % {clinics} AS {CLINIC_ID}")
    with configured(spark, {MAX_TASK_ROWS_KEY: "40000"}):
        counts = aggregate_spine(spine, [CLINIC_ID], {"count": "count(*)"})
    assert (
        bool(CLINIC_REPARTITION_PATTERN.search(plans_to(counts))) == is_dealt
        and max(row_counts) < 25_000
    )
    assert counts.selectExpr("count(*)", "sum(count)").first() == (clinics, 200_000)
