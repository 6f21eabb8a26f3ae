from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from peerlift.session import MAX_BROADCAST_ROWS_KEY, STARTUP_OPTIONS, MAX_TASK_ROWS_KEY
from peerlift.sources import scratch
from tests.awkward import write_edge_case_tables
from tests.support import DuckDbReference, configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = STARTUP_OPTIONS | {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    session = SparkSession.builder.master("local[4]").config(map=options).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables by splitting groups and disabling broadcasts."""
    limits = {
        MAX_TASK_ROWS_KEY: "40",
        MAX_BROADCAST_ROWS_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, limits):
        yield


@pytest.fixture
def plans_to(
    monkeypatch: pytest.MonkeyPatch, capsys: pytest.CaptureFixture
) -> Callable[[DataFrame], str]:
    """Return a function that captures physical plans: intermediates stored since its last call, then the result."""
    original_store = scratch.store

    def explain_and_store(df: DataFrame, *path_parts: str) -> DataFrame:
        df.explain()
        return original_store(df, *path_parts)

    def capture_plans(result_df: DataFrame) -> str:
        result_df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    monkeypatch.setattr(scratch, "store", explain_and_store)
    return capture_plans


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_sql(awkward: str) -> DuckDbReference:
    return DuckDbReference(awkward)
