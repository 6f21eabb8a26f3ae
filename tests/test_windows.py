"""Test native and distributed windows against brute-force results with a skewed key, many ties and a null key."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from peerlift.learning.queries import action_uplift_model
from peerlift.operators.windows import (
    DistributedWindows,
    NativeWindows,
    choose_window_strategy,
)
from peerlift.plans.field_queries import sample_rotation_plan
from peerlift.session import MAX_TASK_ROWS_KEY
from tests.support import assert_same_rows, configured

_rng = random.Random(5)
ROWS = [
    {
        "id": row_id,
        "team": _rng.choice(["hot", "hot", "hot", None, f"small {row_id % 9}"]),
        "score": _rng.choice([0.0, 0.0, 0.0, -2.5, _rng.random()]),
        "maybe": _rng.choice([None, float(row_id % 4)]),
    }
    for row_id in range(400)
] + [{"id": 400, "team": "alone", "score": 1.0, "maybe": None}]


def get_rows_in_same_group(row):
    return [other for other in ROWS if other["team"] == row["team"]]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(pa.Table.from_pylist(ROWS))


@pytest.fixture(
    params=[NativeWindows(), DistributedWindows(slices=12, spread_by="id")],
    ids=["whole", "split"],
)
def windows(request):
    return request.param


@pytest.mark.parametrize("among", [None, "maybe > 0"])
def test_row_number(rows, windows, among):
    def compute_row_number(row):
        ranked = sorted(
            (-r["score"], r["id"])
            for r in get_rows_in_same_group(row)
            if not among or r["maybe"]
        )
        return (
            ranked.index((-row["score"], row["id"])) + 1
            if not among or row["maybe"]
            else None
        )

    actual = windows.row_number(rows, "place", ["team"], ["-score", "id"], among)
    assert_same_rows(actual, [row | {"place": compute_row_number(row)} for row in ROWS])


def test_cume_dist(rows, windows):
    def compute_cume_dist(row, sort_key):
        return sum(
            sort_key(other) <= sort_key(row) for other in get_rows_in_same_group(row)
        ) / len(get_rows_in_same_group(row))

    expected = [
        row
        | {
            "a": compute_cume_dist(row, lambda r: r["score"]),
            "b": compute_cume_dist(row, lambda r: r["id"] % 2),
        }
        for row in ROWS
    ]
    assert_same_rows(
        windows.cume_dist(rows, ["team"], {"a": "score", "b": "id % 2"}), expected
    )


def test_totals_and_distinct_counts(rows, windows):
    actual = windows.count_distinct(
        windows.totals(rows, ["team"], {"size": "count(*)"}), "kinds", ["team"], "maybe"
    )
    expected = [
        row
        | {
            "size": len(get_rows_in_same_group(row)),
            "kinds": len({r["maybe"] for r in get_rows_in_same_group(row)} - {None}),
        }
        for row in ROWS
    ]
    assert_same_rows(actual, expected)


def test_percentiles_interpolate_and_ignore_nulls(rows, windows):
    quantiles = [0.0, 0.33, 0.95, 1.0]
    for row in windows.percentiles(
        rows, ["team"], {f"of_{c}": (c, quantiles) for c in ("score", "maybe")}
    ).collect():
        for name in ("score", "maybe"):
            values = [
                other[name]
                for other in get_rows_in_same_group(row)
                if other[name] is not None
            ]
            assert row[f"of_{name}"] == (
                pytest.approx(list(np.quantile(values, quantiles))) if values else None
            )


def test_distributed_strategy_is_chosen_only_above_task_row_limit(rows, tight_limits):
    assert isinstance(choose_window_strategy(rows, ["team"]), DistributedWindows)
    assert isinstance(
        choose_window_strategy(rows.filter("team LIKE 'small%'"), ["team"]),
        NativeWindows,
    )


def test_skewed_group_with_ties_is_distributed_across_partitions(spark, tight_limits):
    skewed_df = spark.range(200_000).selectExpr("id", "'hot' AS team", "0D AS score")
    windows = DistributedWindows(slices=24, spread_by="id")
    for result in (
        windows.row_number(skewed_df, "x", ["team"], ["score", "id"]),
        windows.cume_dist(skewed_df, ["team"], {"x": "score"}),
        windows.totals(skewed_df, ["team"], {"x": "count(*)"}),
    ):
        partition_stats = result.groupBy(spark_partition_id()).agg(
            count("*").alias("rows"), F.max("x"), F.max("id")
        )
        # Disable AQE, which would coalesce these small partitions and hide the key distribution.
        with configured(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "24",
            },
        ):
            assert (
                max(partition.rows for partition in partition_stats.collect()) < 60_000
            )


@pytest.mark.parametrize("query", [sample_rotation_plan, action_uplift_model])
def test_distributed_windows_match_native_results(spark, awkward, query):
    expected = query(spark, awkward).toArrow()
    with configured(spark, {MAX_TASK_ROWS_KEY: "20"}):
        assert_same_rows(query(spark, awkward), expected)
