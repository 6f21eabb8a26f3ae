"""Test streaming queries with out-of-order input, restarts between batches and batch replay."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest
from peerlift.streaming import sales
from peerlift.streaming.live import Feed
from tests.builders import make_arrow_table, column, read_rows, make_sale, table
from tests.support import records


def make_shuffled_part_writer(input_dir, table_name):
    rows = read_rows(input_dir, table_name)
    random.Random(2).shuffle(rows)
    return lambda part, path: pq.write_table(
        make_arrow_table(table_name, rows[part::3]), path
    )


def grouped(rows, keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return [
        (dict(zip(keys, values, strict=True)), group)
        for values, group in groups.items()
    ]


def total(rows, col_name):
    return sum(row[col_name] or 0 for row in rows)


def test_polling_stream_reports_lost_series_until_recovery(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    stream = sales.watch_lost_series(
        spark,
        Feed(str(tmp_path / "landing"), every="1 second"),
        str(tmp_path / "output"),
    )
    try:
        for age, status, expected_lost_months in [
            (1, "Lost", [1]),
            (70, "Long term lost", [2]),
            (0, "Recover", []),
        ]:
            batch_df = table(
                spark, "sales_spine", [make_sale(1, age, 0, status=status)]
            )
            batch_df.write.parquet(str(tmp_path / "landing"), "append")
            stream.query.processAllAvailable()
            assert column(stream.table.read(), "lost_months") == expected_lost_months
    finally:
        stream.query.stop()
