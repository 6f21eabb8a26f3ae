from __future__ import annotations

import hashlib

import pytest
from pyspark.sql.functions import col

from peerlift.llm.merkle import (
    with_fingerprint,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    generate_text,
    add_conflicting_columns,
)

LINES = [f"é {generate_text(seed, 8)}" for seed in range(60)]
DOCUMENT_TEXT = "\n".join(LINES)


def compute_expected_root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for line in (text or "").split("\n"):
        leaf_hash = hash_node("paragraph", line)
        sections[-1] += leaf_hash
        if not line or leaf_hash < "2":
            sections.append("")
    return hash_node(
        "document",
        "".join(
            hash_node("section", leaf_hashes) for leaf_hashes in sections if leaf_hashes
        ),
    )


def test_root_hashes_match_if_and_only_if_texts_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        DOCUMENT_TEXT,
        DOCUMENT_TEXT,
        DOCUMENT_TEXT + "\n",
        "a\nb",
        "b\na",
        "ab",
        "a\n\nb",
        "\n".join(map(str, range(50_000))),
    ]
    fingerprinted_df = with_fingerprint(
        add_conflicting_columns(corpus(spark, texts), "Tree", "fingerprint")
    )
    rows = collect_sorted_by_id(
        fingerprinted_df.select("doc_id", "fingerprint", "tree.width")
    )
    assert [row["fingerprint"] for row in rows] == [
        compute_expected_root(text) for text in texts
    ]
    assert [row["width"] for row in rows] == [len(text or "") + 1 for text in texts]
    assert len({row["fingerprint"] for row in rows}) == len(
        {text or "" for text in texts}
    )
    assert (
        "Python" not in fingerprinted_df._jdf.queryExecution().executedPlan().toString()
    )


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    cases = [
        ("", "", 1.0),
        (DOCUMENT_TEXT, DOCUMENT_TEXT, 1.0),
        ("abc\nd", "abc\nefghi", 0.5),
        ("a", "b", 0.0),
        ("a\nb\na", "b\na", 1.0),
    ]
    pairs_df = spark.createDataFrame(cases, "one string, other string, expected double")
    for row in pairs_df.withColumn(
        "found", tree_similarity(merkle_tree(col("one")), merkle_tree(col("other")))
    ).collect():
        assert row.found == pytest.approx(row.expected)


def test_insertion_changes_only_adjacent_section_hashes(spark):
    edited_text = "\n".join([*LINES[:5], "new", *LINES[5:]])
    trees_df = with_fingerprint(corpus(spark, [DOCUMENT_TEXT, edited_text])).sort(
        "doc_id"
    )
    old_hashes, new_hashes = (
        set(row[0]) for row in trees_df.select("tree.children.hash").collect()
    )
    assert len(old_hashes) > 4 and len(old_hashes - new_hashes) <= 1


def test_locates_edits_at_paragraph_level(spark):
    old_texts = {
        0: DOCUMENT_TEXT,
        1: DOCUMENT_TEXT,
        2: "a\nb",
        3: "a\nb",
        4: "gone",
        6: None,
    }
    new_texts = {
        0: DOCUMENT_TEXT,
        1: DOCUMENT_TEXT.replace(LINES[40], "😀 changed") + "\nend",
        2: "b\na",
        3: "a\nb\na",
        5: "new",
        6: "",
    }
    old_df, new_df = (
        with_fingerprint(corpus(spark, [*snapshot.values()] * 2, [*snapshot] * 2))
        for snapshot in (old_texts, new_texts)
    )
    edits = [
        (
            row.doc_id,
            row.change,
            (old_texts if row.change == "removed" else new_texts)[row.doc_id][
                row.start : row.end
            ],
        )
        for row in locate_edits(old_df, new_df).collect()
    ]
    assert sorted(edits) == [
        (1, "added", "end"),
        (1, "added", "😀 changed"),
        (1, "removed", LINES[40]),
        (2, "reordered", "b\na"),
        (3, "added", "a"),
        (4, "removed", "gone"),
        (5, "added", "new"),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = with_fingerprint(corpus(spark, []))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
