"""Queries that run each operator on a directory of corpus tables and return one row per document.

Long results are reported as SHA-256 digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from peerlift.llm import (
    decontamination,
    language_id,
    lm_scoring,
    near_duplicates,
    piece_codec,
    pii_surrogates,
    secret_scan,
    token_counts,
    toxicity,
)
from peerlift.llm.ngram_counts import count_ngrams
from peerlift.llm.piece_model import load_model

SURROGATE_KEY_CONF = "spark.peerlift.surrogates.secret"
_INSECURE_DEFAULT_KEY = "not secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page, using a text model trained on all documents."""
    model = language_id.train_text_model(read_table(spark, data_dir, "documents"))
    return language_id.identify_languages(
        read_table(spark, data_dir, "pages"), model
    ).select(
        "page_id",
        "language",
        "confidence",
        "text_language",
        "declared_language",
        "host",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles, and flag the one to keep in each group."""
    return near_duplicates.near_duplicate_groups(
        _read_texts(spark, data_dir), near_duplicates.MatchConfig(shingle_words=4)
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text. Set ``SURROGATE_KEY_CONF`` before publishing: the default key is public."""
    key = spark.conf.get(SURROGATE_KEY_CONF, _INSECURE_DEFAULT_KEY)
    return pii_surrogates.replace_personal_data(
        _read_texts(spark, data_dir), key
    ).select(
        "doc_id",
        "text",
        size("entities").cast("long").alias("n_entities"),
        _format_spans(col("entities")).alias("spans"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text to SentencePiece ids and decode it again."""
    return piece_codec.round_trip(
        _read_texts(spark, data_dir), load_model(spark)
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count under unigram segmentation, with its language and source for budgeting."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), load_model(spark)
    )
    return counts.select("doc_id", "lang", "source", "n_tokens")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: the matched word count, benchmark items and spans."""
    overlap = decontamination.find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(hit_spans, span -> concat_ws(':', span.start, span.end)), ',') AS spans",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the classifier chain on the labelled documents."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    sample = toxicity.labelled_sample(_read_texts(spark, data_dir), labels)
    return toxicity.train_chain(toxicity.with_seed_categories(sample))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    return toxicity.score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 probability of each text under a model trained on 90% of the documents."""
    docs = _read_texts(spark, data_dir)
    held_out = expr("crc32(CAST(doc_id AS string)) % 10 <=> 0")
    model = count_ngrams(docs.filter(~held_out))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest for the base rules, and spans for all rules."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    return secret_scan.find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )
