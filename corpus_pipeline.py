"""Preprocess raw documents into token ids for training.

Each stage takes the session, the output of the previous stage, and the directory of the corpus tables.
All but the last preserve the input columns. Null text passes every filter and is encoded as an empty
string; an empty input produces an empty output.

    spark-submit corpus_pipeline.py CORPUS OUTPUT [--resume]
"""

from __future__ import annotations

import argparse
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from peerlift.llm import (
    decontamination,
    near_duplicates,
    piece_codec,
    secret_scan,
    toxicity,
)
from peerlift.llm.columns import whole_text
from peerlift.llm.piece_model import load_model
from peerlift.llm.queries import read_table, toxicity_model
from peerlift.session import get_session
from peerlift.sources import files
from peerlift.sources.scratch import create_scratch_folder, scratch_scope, store


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus's labelled documents."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, corpus_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at 0.8 similarity, keeping one row with the lowest id per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, corpus_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No documents are dropped."""
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def encode(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace the text with SentencePiece ``token_ids``, a token count and a lossless round-trip flag."""
    encoded = piece_codec.round_trip(docs, load_model(spark))
    metrics = {
        "n_tokens": size("token_ids").cast("long"),
        "is_lossless": col("decoded") == whole_text(),
    }
    return encoded.withColumns(metrics).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``corpus_dir``."""
    return _through(spark, corpus_dir, STAGES)


def _through(spark: SparkSession, corpus_dir: str, stages: list) -> DataFrame:
    """Run ``stages`` in order, materializing each result as Parquet and deleting it once the next is written."""
    if not stages:
        return read_table(spark, corpus_dir, "documents")
    *upstream_stages, (name, stage) = stages
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return store(
            stage(spark, _through(spark, corpus_dir, upstream_stages), corpus_dir),
            folder,
            name,
        )


class StageResult(NamedTuple):
    """A stage's input and output document counts, and the path of its Parquet output."""

    stage: str
    given: int
    kept: int
    path: str


def run_with_checkpoints(
    spark: SparkSession, corpus_dir: str, output_dir: str, resume: bool = False
) -> list[StageResult]:
    """Like ``run``, but checkpoint every stage to ``output_dir``, so an interruption loses at most one stage.

    With ``resume``, which assumes an unchanged corpus, completed stages are loaded instead of rerun. Without
    it they raise ``FileExistsError``. Each stage attempt writes to a new folder, so nothing is overwritten.
    """
    checkpoints = {
        name: files.list_committed_folders(spark, f"{output_dir}/{name}")
        for name, _ in STAGES
    }
    if any(checkpoints.values()) and not resume:
        raise FileExistsError(
            f"{output_dir} holds finished stages; resume that run or choose another folder"
        )
    docs = read_table(spark, corpus_dir, "documents")
    results = []
    for name, stage in STAGES:
        path = f"{output_dir}/{name}/{min(checkpoints[name], default=uuid.uuid4().hex)}"
        if not checkpoints[name]:
            with scratch_scope():
                stage(spark, docs, corpus_dir).write.parquet(path)
            files.mark_complete(spark, path)
        input_count = results[-1].kept if results else docs.count()
        docs = spark.read.parquet(path)
        results.append(StageResult(name, input_count, docs.count(), path))
    return results


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and encode a text corpus."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="continue a stopped run on the same corpus",
    )
    args = parser.parse_args(argv)
    for result in run_with_checkpoints(
        get_session("corpus-pipeline"), args.corpus, args.output, args.resume
    ):
        print(
            f"{result.stage} kept {result.kept} of {result.given} documents in {result.path}"
        )


if __name__ == "__main__":
    main()
