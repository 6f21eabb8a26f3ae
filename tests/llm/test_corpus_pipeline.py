"""Corpus pipeline tests. The toxic text and the credential are synthetic test data."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from peerlift.llm.piece_codec import decode
from peerlift.llm.piece_model import load_model
from peerlift.llm.queries import read_table
from tests.llm.corpus import collect_sorted_by_id, generate_text

BENCHMARK_ITEM = generate_text(1, 25)
INJECTED_DOCS = {
    100: f"{generate_text(2, 200)} idiot",
    101: generate_text(2, 200),
    102: f"{generate_text(2, 200)} again",
    103: f"{generate_text(3, 80)} {BENCHMARK_ITEM.upper()}",
    104: 'The password = "made-up-value" é',
    105: None,
    106: "",
    107: generate_text(4, 40_000),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = {
        doc_id: generate_text(1000 + doc_id, 30, 200) + " idiot" * (doc_id % 4 == 0)
        for doc_id in range(100)
    } | INJECTED_DOCS
    conflicting_columns = dict.fromkeys(
        ["toxic", "kept", "contaminated", "secrets", "token_ids"], "mine"
    )
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        | conflicting_columns
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": [*docs, docs[1]],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id % 4 == 0)} for doc_id in range(100)
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(
            decode(corpus_pipeline.run(spark, folder), load_model(spark))
        )
    }
    assert list(rows) == [
        *(doc_id for doc_id in range(100) if doc_id % 4),
        101,
        104,
        105,
        106,
        107,
    ]
    assert all(
        rows[doc_id]["decoded"] == (INJECTED_DOCS[doc_id] or "")
        for doc_id in (101, 105, 106, 107)
    )
    assert rows[104]["decoded"] == 'The password = "[REDACTED]" é'
    for row in rows.values():
        assert (row["n_chars"], row["n_tokens"]) == (
            len(row["decoded"]),
            len(row["token_ids"]),
        )
        assert (
            row["toxic"]
            == row["kept"]
            == row["contaminated"]
            == row["secrets"]
            == "mine"
            and row["is_lossless"]
        )


def test_stages_preserve_schema_on_empty_input(spark, folder):
    empty_df = read_table(spark, folder, "documents").limit(0)
    results = [stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
    assert not any(result.collect() for result in results)


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs_df, sf_dir: docs_df.filter(condition)

    def run_pipeline(first_condition, second_condition, resume=False):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [
                ("first", make_filter_stage(first_condition)),
                ("second", make_filter_stage(second_condition)),
            ],
        )
        return corpus_pipeline.run_with_checkpoints(
            spark, folder, str(tmp_path), resume
        )

    failing_condition = "assert_true(doc_id < 0, 'disk full') IS NULL"
    with pytest.raises(Exception, match="disk full"):
        run_pipeline("doc_id >= 100", failing_condition)
    with pytest.raises(FileExistsError):
        run_pipeline("true", "true")
    results = run_pipeline(failing_condition, "text IS NULL", resume=True)
    assert [result[:3] for result in results] == [("first", 109, 8), ("second", 8, 1)]
    assert spark.read.parquet(results[-1].path).first().doc_id == 105
