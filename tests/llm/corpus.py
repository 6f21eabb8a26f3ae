"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.builders import read_rows
from tests.support import data_dir, records

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t a\r\n\x0b\x0cB ",
    "\x00",
    "É İ ß 😀 𝔘 日本語",
    "no\xa0break\u2028line\x1cfile\x85next",
    "▁ ▁x",
    "x" * 5000,
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def corpus(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a document DataFrame with three partitions. IDs start at 0 unless ``ids`` is given."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(list(range(len(texts)) if ids is None else ids), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def add_conflicting_columns(docs_df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns plus one whose name needs quoting, each with its own name as its value."""
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*column_names, "a.b c"))
    )


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    return sorted(records(df), key=lambda row: (row[id_col] is None, row[id_col]))


def read_sample_rows(table_name: str, scale_factor: str = "sf0.001") -> list[dict]:
    rows = read_rows(data_dir(scale_factor), table_name)
    return sorted(rows, key=lambda row: next(iter(row.values())))
