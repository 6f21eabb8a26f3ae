"""Helpers for building small test tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from peerlift.columns import (
    CATEGORY,
    CLINIC_ID,
    MONTH,
    SALES,
    SPECIES,
    STATUS,
    MONTHS_SINCE_ACTIVATION,
    TIER,
    VOLUME,
)
from peerlift.functions.months import add_months
from peerlift.sources.schemas import TABLES

AS_OF = date(2026, 8, 1)


def ago(months: int) -> date:
    return add_months(AS_OF, -months)


def to_decimal(amount: float | str | None) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_sale(
    clinic: int,
    months_ago: int,
    sales: float | str | None,
    category: str = "Renal",
    status: str | None = "Active",
    *,
    volume: float | None = None,
    species: str = "Feline",
    tier: str | None = "A",
    streak: int | None = None,
    **overrides: object,
) -> dict:
    """Build a sales spine row dated ``months_ago`` months before ``AS_OF``."""
    keys = {
        CLINIC_ID: clinic,
        MONTH: ago(months_ago),
        CATEGORY: category,
        SPECIES: species,
    }
    amounts = {SALES.source: to_decimal(sales), VOLUME.source: to_decimal(volume)}
    return (
        keys
        | amounts
        | {STATUS: status, TIER: tier, MONTHS_SINCE_ACTIVATION: streak}
        | overrides
    )


def make_revision(revision_id: int, day: int, row: dict) -> dict:
    return row | {
        "revision_id": revision_id,
        "extracted_at": datetime(2026, 9, day, tzinfo=UTC),
    }


def make_export_row(
    clinic: int,
    run_label: str = "current",
    category: str = "Renal",
    **overrides: object,
) -> dict:
    keys = {"clinic_id": clinic, "disease_category": category, "species": "Cat"}
    return keys | {"run_label": run_label, "scheduled_month": AS_OF} | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a DataFrame from lists of column values, repeating single-value lists for every row."""
    n_rows = max(map(len, columns.values()))
    return spark.createDataFrame(
        pa.table(
            {name: values * (n_rows // len(values)) for name, values in columns.items()}
        )
    )


def column(df: DataFrame, column_name: str, *order_by: str) -> list:
    return [
        row[column_name]
        for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every source table as Parquet and return the directory. Unspecified tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
