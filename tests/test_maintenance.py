from __future__ import annotations

import pytest
from peerlift.maintenance import queries
from peerlift.maintenance.segment_history import backfill_segments, read_segment_history
from peerlift.settings import DEFAULT_SETTINGS
from peerlift.sources.tables import Sources
from tests.builders import ago, column, table
from tests.support import assert_same_rows, records


def test_backfill_overwrites_only_the_requested_run_month(
    spark, awkward, awkward_sql, tmp_path
):
    queries.segment_history(spark, awkward, store_dir=str(tmp_path))
    backfill_segments(
        Sources.parquet(spark, awkward).spine, [ago(4)], DEFAULT_SETTINGS, str(tmp_path)
    )
    assert_same_rows(
        read_segment_history(spark, str(tmp_path)),
        awkward_sql.result("segment_history"),
    )
