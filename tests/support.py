"""Helpers for comparing results and running the reference SQL that defines the expected output."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from peerlift import plain_sql
from peerlift.sources.schemas import TABLES

Rows = DataFrame | pa.Table | list[dict]


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class DuckDbReference:
    """Run reference SQL in DuckDB over a directory of tables. Each statement is materialized once, on first use."""

    def __init__(
        self, input_dir: str, statements: Mapping[str, str] | None = None
    ) -> None:
        self.statements = statements or plain_sql.load()
        self.built: set[str] = set()
        self.db = duckdb.connect()
        for name in TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                self.db.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)

    def result(self, name: str) -> pa.Table:
        for step in plain_sql.resolve_build_order(name, self.statements):
            if step not in self.built:
                self.db.execute(f"CREATE TABLE {step} AS {self.statements[step]}")
                self.built.add(step)
        return self.db.table(name).to_arrow_table()


def records(table: Rows) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def _is_same(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and isinstance(actual, bool) == isinstance(expected, bool)


def assert_same_rows(actual: Rows, expected: Rows, may_be_empty: bool = False) -> None:
    """Assert that rows match in any order, comparing doubles with a 1e-9 tolerance and other values exactly.

    Comparing two empty results would pass trivially, so it fails unless ``may_be_empty`` is set.
    """
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        assert may_be_empty, "Both results are empty"
        return
    assert actual[0].keys() == expected[0].keys(), actual[0].keys() ^ expected[0].keys()
    sort_columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )

    def sort_key(row: dict) -> list[tuple]:
        return [(row[name] is None, row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_same(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
