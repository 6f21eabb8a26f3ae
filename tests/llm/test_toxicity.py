"""The insults in this module are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from peerlift.llm import queries, toxicity
from peerlift.llm.classifier_chain import TermMatrix, fit_chain, predict_chain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir


def make_term_matrix(term_presence):
    return TermMatrix(*np.nonzero(term_presence), *term_presence.shape)


def train(docs, labels):
    return toxicity.train_chain(
        toxicity.with_seed_categories(toxicity.labelled_sample(docs, labels))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    toxic_words = [
        rng.choice(["idiot", "scum", "zörglub"]) if i % 4 == 0 else ""
        for i in range(600)
    ]
    docs = corpus(
        spark,
        [
            *(
                f"{generate_text(i, 40, 300)} {word}"
                for i, word in enumerate(toxic_words)
            ),
            None,
        ],
    )
    labels = [
        *((i, int(bool(word))) for i, word in enumerate(toxic_words)),
        (0, 0),
        (1, None),
        (600, 0),
        (None, 1),
        (999, 1),
    ]
    return train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_classifies_categories_regardless_of_position_in_text(spark, model):
    texts = [
        "You IDIOT!",
        f"{generate_text(1000, 50_000, 300)} scum.",
        "Zörglubs...",
        generate_text(1001, 50_000, 300),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        toxicity.score_toxicity(
            add_conflicting_columns(corpus(spark, texts), "toxic", "p_insult"), model
        )
    )
    assert [row["toxic"] for row in rows] == [True] * 3 + [False] * (len(texts) - 3)
    predicted = [
        [name for name in toxicity.CATEGORIES if row[f"p_{name}"] > 0.5]
        for row in rows[:4]
    ]
    assert predicted == [
        ["insult", "toxic"],
        ["degrading", "toxic"],
        ["other_abuse", "toxic"],
        [],
    ]
    assert min(model.held_out_accuracy.values()) > 0.99


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    docs = add_conflicting_columns(
        corpus(spark, ["idiot", "fine", "fine", None], [1, 2, 2, None]), "toxic"
    )
    assert collect_sorted_by_id(
        toxicity.drop_toxic(docs, model)
    ) == collect_sorted_by_id(docs.where("NOT doc_id <=> 1"))
    assert toxicity.drop_toxic(corpus(spark, []), model).collect() == []


def test_chained_classifier_uses_earlier_category_as_feature():
    term_presence = np.random.default_rng(0).random((600, 2)) < 0.5
    labels = np.column_stack(
        [term_presence[:, 0], term_presence[:, 1] & ~term_presence[:, 0]]
    )
    classifiers, _ = fit_chain(
        make_term_matrix(term_presence), labels * 1.0, np.arange(600) % 4
    )
    assert classifiers[1].term_weights[0] == 0 and classifiers[1].chain_weights[1] < -3
    assert (
        (predict_chain(classifiers, make_term_matrix(term_presence)) > 0.5) == labels
    ).all()


def test_overfitted_classifier_gets_low_weight_in_next_classifier():
    noise = np.arange(400) % 21 == 0
    unique_terms = make_term_matrix(np.repeat(np.eye(400, dtype=bool), 10, axis=1))
    classifiers, held_out = fit_chain(
        unique_terms, np.column_stack([noise, noise]) * 1.0, np.arange(400) % 4
    )
    assert (
        predict_chain(classifiers, unique_terms)[noise, 0].min() > 0.9
        and held_out[noise, 0].max() < 0.1
    )
    assert abs(classifiers[1].chain_weights[1]) < 0.5


def test_labelled_sample_is_bounded_and_independent_of_row_order(spark):
    docs = corpus(spark, map(str, range(200)))
    labels = spark.range(200).selectExpr("id AS doc_id", "int(id < 5) AS toxic")
    first, second = (
        sorted(
            toxicity.labelled_sample(
                docs, labels.repartition(num_partitions), 20
            ).collect()
        )
        for num_partitions in (1, 5)
    )
    assert first == second and sorted(row.toxic for row in first) == [0] * 20 + [1] * 5


def test_model_trained_without_labels_drops_no_rows(spark):
    docs = corpus(spark, ["idiot", None])
    assert (
        toxicity.drop_toxic(
            docs, train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
        ).count()
        == 2
    )


def test_held_out_recall_and_false_positive_rate_on_sample_corpus(spark):
    docs, labels = (
        queries.read_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = docs.join(
        labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    scored = (
        toxicity.score_toxicity(held_out, train(docs, labels.where("doc_id % 4 > 0")))
        .drop("text")
        .toPandas()
    )
    assert (
        scored["toxic"][scored["truth"]].mean() > 0.9
        and scored["toxic"][~scored["truth"]].mean() < 0.01
    )
