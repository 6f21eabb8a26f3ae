"""Test that the task count scales with the row count, even when the data is small in bytes."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest

from peerlift.columns import CLINIC_ID, ITEM_KEYS, MONTH, SERIES_KEYS, TERRITORY
from peerlift.operators import series
from peerlift.operators.scoring import SCORE_GROUP, PERCENTILE_FEATURES
from peerlift.operators.sketches import approx_percentile_score
from peerlift.plans import field_queries, outlook_queries
from peerlift.plans.outlook import Facts, Outlook
from peerlift.session import MAX_BROADCAST_ROWS_KEY, MAX_TASK_ROWS_KEY
from peerlift.settings import DEFAULT_SETTINGS
from peerlift.sources.csv_files import CsvSource, write_csv
from peerlift.sources.tables import Sources
from tests.builders import make_sale, table
from tests.support import assert_same_rows, configured


def get_max_partition_rows(df):
    return (
        df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )


def get_shuffle_partition_counts(key, plan):
    return [
        int(num_partitions)
        for num_partitions in re.findall(rf"hashpartitioning\({key}, (\d+)\)", plan)
    ]


@pytest.fixture(scope="module")
def series_count(spark, awkward):
    return Sources.parquet(spark, awkward).spine.select(*SERIES_KEYS).distinct().count()


def test_parsed_csv_is_stored_compressed_and_split_across_partitions(spark, tmp_path):
    source_df = spark.range(0, 300_000, 1, 1).selectExpr("id", "hash(id) AS amount")
    write_csv(source_df, str(tmp_path), "extract", compression="gzip")
    with configured(
        spark, {MAX_TASK_ROWS_KEY: "10000", "spark.sql.files.openCostInBytes": "4m"}
    ):
        original_conf = spark.conf.getAll
        loaded_df = (
            CsvSource.open(spark, f"{tmp_path}/extract")
            .load(source_df.schema, str)
            .rows
        )
        assert spark.conf.getAll == original_conf
        assert get_max_partition_rows(loaded_df) == 100_000
    [parquet_path] = loaded_df.inputFiles()
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"
    assert loaded_df.count() == 300_000 and source_df.exceptAll(loaded_df).isEmpty()


@pytest.mark.parametrize("rows", [200_000, 600_000])
def test_scan_partition_size_stays_bounded_as_spine_grows(spark, tmp_path, rows):
    clinics = spark.range(rows).selectExpr(f"xxhash64(id) AS {CLINIC_ID}")
    pq.write_table(
        clinics.toArrow(), tmp_path / "sales_spine.parquet", row_group_size=5000
    )
    with configured(spark, {MAX_TASK_ROWS_KEY: "10000"}):
        spine = Sources.parquet(spark, str(tmp_path)).spine
    assert get_max_partition_rows(spine) <= 25_000
    assert (
        spine.count() == rows and clinics.exceptAll(spine.select(CLINIC_ID)).isEmpty()
    )
    assert spine.join(spine.select(CLINIC_ID), CLINIC_ID).count() == rows


@pytest.mark.parametrize("broadcast_rows", ["500000", "30"])
def test_series_sort_by_clinic_uses_bounded_partitions(
    spark, awkward, awkward_sql, series_count, broadcast_rows
):
    with configured(
        spark, {MAX_TASK_ROWS_KEY: "200", MAX_BROADCAST_ROWS_KEY: broadcast_rows}
    ):
        result = outlook_queries.volume_opportunity(spark, awkward)
    assert result.rdd.getNumPartitions() == math.ceil(series_count / 100)
    assert_same_rows(result, awkward_sql.result("volume_opportunity"))


def test_large_profile_scan_uses_bounded_partitions(spark):
    clinics = spark.range(0, 200_000, 1, 40).selectExpr(f"xxhash64(id) AS {CLINIC_ID}")
    spine = clinics.crossJoin(
        table(spark, "sales_spine", [make_sale(1, 0, 5)])
        .drop(CLINIC_ID)
        .hint("broadcast")
    )
    with configured(spark, {MAX_TASK_ROWS_KEY: "4000"}):
        profile = Outlook(
            Sources(lambda name: spine), DEFAULT_SETTINGS, Facts.PEERS
        ).profile
    assert profile.count() == 200_000 and get_max_partition_rows(profile) < 10_000


def test_approx_percentile_score_uses_bounded_partitions(spark):
    features = spark.range(0, 300_000, 1, 1).selectExpr(
        f"xxhash64(id) AS {CLINIC_ID}",
        *(f"'x' AS {name}" for name in (*ITEM_KEYS, *SCORE_GROUP)),
        *(f"double(id % 100) AS {name}" for name in PERCENTILE_FEATURES.values()),
    )
    with configured(
        spark, {MAX_TASK_ROWS_KEY: "20000", "spark.sql.files.openCostInBytes": "4m"}
    ):
        scored = approx_percentile_score(features)
        assert scored.count() == 300_000 and get_max_partition_rows(scored) == 100_000


@pytest.mark.parametrize(("rows", "tasks"), [(8000, 8), (16_000, 16)])
def test_shuffle_partitions_scale_with_row_count_after_partial_aggregation(
    spark, plans_to, rows, tasks
):
    spine = spark.range(0, rows, 1, 2).selectExpr(
        f"id div 20 AS {CLINIC_ID}",
        *(f"'x' AS {key}" for key in ITEM_KEYS),
        f"add_months('2025-01-01', id % 20) AS {MONTH}",
    )
    with configured(spark, {MAX_TASK_ROWS_KEY: "500"}):
        profile = series.build_series_profile(spine, series.last_month_agg())
    assert get_shuffle_partition_counts(CLINIC_ID, plans_to(profile))[0] == tasks
    assert_same_rows(
        profile,
        spine.groupBy(*SERIES_KEYS)
        .agg({MONTH: "max"})
        .toDF(*SERIES_KEYS, "last_month"),
    )


def test_territory_ranking_partitions_scale_with_series_count(
    spark, awkward, awkward_sql, series_count, plans_to
):
    with configured(spark, {MAX_TASK_ROWS_KEY: "200"}):
        ranks = field_queries.opportunity_ranks(spark, awkward)
    assert math.ceil(series_count / 100) in get_shuffle_partition_counts(
        TERRITORY, plans_to(ranks)
    )
    assert_same_rows(ranks, awkward_sql.result("opportunity_ranks"))
