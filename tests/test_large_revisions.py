"""Tests for merging revisions that exceed the broadcast row limit."""

from __future__ import annotations

from pyspark.sql import SparkSession
from peerlift.session import MAX_BROADCAST_ROWS_KEY
from peerlift.sources.partitioned import write_partitioned
from tests.builders import column, table
from tests.support import assert_same_rows

LOW_BROADCAST_LIMIT = {MAX_BROADCAST_ROWS_KEY: "20"}


def test_write_partitioned_handles_many_partitions_and_preserves_session_state(
    spark, tmp_path
):
    df = spark.range(0, 260, 1, 1).selectExpr("id", "id % 130 AS part")
    original_conf = spark.conf.getAll
    write_partitioned(df, str(tmp_path), "part")
    assert len(list(tmp_path.glob("part=*"))) == 130
    assert_same_rows(spark.read.parquet(str(tmp_path)), df)
    assert (
        spark.conf.getAll
        == original_conf
        == SparkSession.getActiveSession().conf.getAll
    )
    assert not [
        view
        for view in spark.catalog.listTables("global_temp")
        if view.name.startswith("peerlift")
    ]
