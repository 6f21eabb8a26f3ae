"""Multi-label toxicity classification with a classifier chain.

A text's features (terms) are its distinct lowercased words and their five-character prefixes, so an insult has
the same weight at the end of a long text as in a short one. The chain is fitted on a sample of at most
``MAX_ROWS_PER_CLASS`` rows per class (toxic and clean). Spark counts all terms in the sample and selects the
``MAX_TERMS`` most predictive; only those features are collected to the driver for fitting. Scoring reads each
text in full and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from peerlift.llm.batches import (
    with_batch_columns,
    to_list_array,
    segment_ids,
    broadcast_model,
)
from peerlift.llm.classifier_chain import (
    MIN_ASSOCIATION,
    BinaryClassifier,
    TermMatrix,
    fit_chain,
    predict_chain,
)
from peerlift.llm.columns import whole_text, apply_with_passthrough
from peerlift.llm.words import hash_values, sorted_unique, split_words, normalise_text
from peerlift.sources.scratch import materialize, materialize_lookup

MAX_ROWS_PER_CLASS = 20_000
MAX_TERMS = 2048
NUM_FOLDS = 4
THRESHOLD = 0.5

# English seed words used to assign categories to texts already labelled toxic.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "degrading": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}
CATEGORIES = (*SEED_WORDS, "other_abuse", "toxic")

_STEM_LENGTH = 5
# In a large sample even common words correlate with the label, so a term must be this many times likelier in toxic texts.
_MIN_LIFT = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain over hashed ``terms``, with its out-of-fold accuracy per category."""

    categories: tuple[str, ...]
    terms: np.ndarray
    links: list[BinaryClassifier]
    held_out_accuracy: dict[str, float]


def _term_matrix(
    texts: pa.Array, vocab: np.ndarray | None = None
) -> tuple[TermMatrix, np.ndarray]:
    """Return a binary document-term matrix and its vocabulary. ``vocab`` defaults to all terms in ``texts``."""
    words, offsets = split_words(normalise_text(pc.utf8_lower(texts)))
    words_and_stems = pa.concat_arrays(
        [words.dictionary, pc.utf8_slice_codeunits(words.dictionary, 0, _STEM_LENGTH)]
    )
    hashes = hash_values(words_and_stems.cast(pa.large_binary()).to_pylist()).view(
        np.int64
    )
    vocab = sorted_unique(hashes) if vocab is None else vocab
    columns = (
        pc.index_in(hashes, pa.array(vocab))
        .fill_null(-1)
        .to_numpy()
        .reshape(2, -1)[:, words.indices.to_numpy()]
    )
    width = max(len(vocab), 1)
    rows, terms = np.divmod(
        sorted_unique((segment_ids(offsets) * width + columns)[columns >= 0]), width
    )
    return TermMatrix(rows, terms, len(texts), len(vocab)), vocab


def _group_by_row(matrix: TermMatrix, values: np.ndarray) -> list[pa.Array]:
    return [
        to_list_array(
            values, np.searchsorted(matrix.rows, np.arange(matrix.n_rows + 1))
        )
    ]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int = MAX_ROWS_PER_CLASS
) -> DataFrame:
    """Sample up to ``max_rows_per_class`` ids per ``toxic`` class by hash, returning ``text`` and the label columns.

    Null ids and null ``toxic`` labels are skipped. Duplicate ids and texts are merged, keeping each label's maximum.
    """
    label_cols = labels.drop("doc_id").columns
    max_labels = [F.max(name).alias(name) for name in label_cols]
    matched_labels = (
        labels.groupBy("doc_id")
        .agg(*max_labels)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    clean, toxic = (
        matched_labels.filter(col("toxic").cast("int") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows_per_class)
        for label in (0, 1)
    )
    sample = docs.select("doc_id", whole_text().alias("text")).join(
        materialize_lookup(clean.union(toxic)), "doc_id"
    )
    return sample.groupBy("text").agg(*max_labels)


def with_seed_categories(
    sample: DataFrame, seeds: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Split the ``toxic`` label into one column per seed-word category, plus ``other_abuse`` for unmatched toxic texts."""
    is_toxic = col("toxic").cast("boolean")
    seed_labels = {
        name: is_toxic & col("text").rlike(rf"(?i)\b(?:{'|'.join(words)})")
        for name, words in seeds.items()
    }
    return sample.withColumns(seed_labels).withColumn(
        "other_abuse", is_toxic & ~array_contains(array(*seeds), True)
    )


def train_chain(
    sample: DataFrame,
    categories: Sequence[str] = CATEGORIES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the chain on a ``labelled_sample`` with a 0/1 column per category. Nulls are treated as 0.

    The last category is the overall label covering the others: it drives feature selection and determines which
    texts are flagged. An empty sample produces a model that flags nothing.
    """

    def extract_term_hashes(texts: pa.Array) -> list[pa.Array]:
        matrix, hashes = _term_matrix(texts)
        return _group_by_row(matrix, hashes[matrix.terms])

    def extract_term_indices(texts: pa.Array) -> list[pa.Array]:
        matrix, _ = _term_matrix(texts, vocab)
        return _group_by_row(matrix, matrix.terms.astype(np.int32))

    targets = {
        f"label_{i}": coalesce(col(name).cast("int"), lit(0))
        for i, name in enumerate(categories)
    }
    sample = materialize(
        sample.withColumns(targets).select(whole_text().alias("text"), *targets)
    )
    overall_label = list(targets)[-1]
    base_rate = sample.selectExpr(
        f"(coalesce(sum({overall_label}), 0) + 0.5D) / (count(*) + 1)"
    ).first()[0]
    association = f"(sum({overall_label}) - count(*) * {base_rate}D) / sqrt(count(*) * {base_rate * (1 - base_rate)}D)"
    lift = f"(sum({overall_label}) / {base_rate}D + 1) / (sum(1 - {overall_label}) / {1 - base_rate}D + 1)"
    ranked_terms = (
        with_batch_columns(sample, "terms array<long>", extract_term_hashes)
        .select(overall_label, explode("terms").alias("term"))
        .groupBy("term")
        .agg(expr(association).alias("association"), expr(lift).alias("lift"))
        .filter(f"association > {MIN_ASSOCIATION} AND lift > {_MIN_LIFT}")
        .orderBy(desc("association"), "term")
    )
    vocab = np.array([row.term for row in ranked_terms.take(max_terms)], np.int64)

    train_data = with_batch_columns(
        sample, "terms array<int>", extract_term_indices
    ).select(*targets, "terms", xxhash64("text").alias("key"))
    train_data = train_data.toArrow().sort_by("key")
    doc_terms = train_data["terms"].combine_chunks()
    matrix = TermMatrix(
        pc.list_parent_indices(doc_terms).to_numpy(),
        doc_terms.flatten().to_numpy(),
        len(doc_terms),
        len(vocab),
    )
    labels = np.column_stack([train_data[name].to_numpy() for name in targets]).astype(
        np.float64
    )
    classifiers, held_out_probs = fit_chain(
        matrix, labels, train_data["key"].to_numpy() % NUM_FOLDS
    )
    accuracy = ((held_out_probs > THRESHOLD) == labels).sum(axis=0) / max(
        len(labels), 1
    )
    return ToxicityModel(
        tuple(categories),
        vocab,
        classifiers,
        dict(zip(categories, accuracy.tolist(), strict=True)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``p_<category>`` per category, and a ``toxic`` flag set when the last category's probability exceeds ``threshold``.

    A text with none of the model's terms, such as a null or empty one, is never flagged.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict(texts: pa.Array) -> list[np.ndarray]:
        matrix, _ = _term_matrix(texts, model_broadcast.value.terms)
        probs = predict_chain(model_broadcast.value.links, matrix)
        has_terms = np.bincount(matrix.rows, minlength=matrix.n_rows) > 0
        return [has_terms & (probs[:, -1] > threshold), *probs.T]

    return with_batch_columns(
        docs,
        ", ".join(
            ["toxic boolean", *(f"`p_{name}` double" for name in model.categories)]
        ),
        predict,
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the non-toxic rows of ``docs`` unchanged."""
    return apply_with_passthrough(
        docs, lambda df: score_toxicity(df, model, threshold).filter("NOT toxic")
    )
