from __future__ import annotations

import random
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pytest

from peerlift import llm, plain_sql
from peerlift.llm import queries
from peerlift.llm.components import connected_components
from peerlift.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from peerlift.llm.similarity_sketch import (
    min_matching_coordinates,
    pairwise_intersection_sizes,
    sketch_sets,
)
from peerlift.llm.tiles import assign_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    corpus,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir


def brute_force_deduplicate(texts, shingle_size):
    tokenized_texts = [WORD_PATTERN.findall(lower_ascii(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 80 * len(shingle_sets[left] | shingle_sets[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": label,
            "kept": doc_id == label,
        }
        for doc_id, label in enumerate(labels)
    ]


def make_borderline_texts():
    """Build text groups with similarities on both sides of the threshold, so comparing only to leaders is insufficient."""
    rng = random.Random(7)

    def replace_random_words(text, n_edits):
        words = text.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = "edit"
        return " ".join(words)

    base_words = generate_text(3, 400).split()
    texts = [*EDGE_CASE_TEXTS, "", None, "Two words", "two\tWORDS", "two words more"]
    texts += [generate_text(1, 50)] * 40 + [
        replace_random_words(generate_text(2, 90), rng.randint(1, 4))
        for _ in range(120)
    ]
    texts += [" ".join(base_words[i : i + 60]) for i in range(0, 300, 5)]
    texts += [
        f"{generate_text(4, 40)} {generate_text(100 + i, rng.randint(3, 12))}"
        for i in range(80)
    ]
    texts += [
        " ".join(generate_text(5, 103).split()[:n_words]) for n_words in (83, 103)
    ]
    texts += [
        " ".join(generate_text(6, 103).split()[:n_words]) for n_words in (82, 103)
    ]
    rng.shuffle(texts)
    return texts


def test_groups_match_brute_force_with_small_tiles_and_no_broadcasts(
    spark, tight_limits
):
    texts = make_borderline_texts()
    groups_df = near_duplicate_groups(
        add_conflicting_columns(corpus(spark, texts), "sketch", "kept"),
        MatchConfig(4, block_docs=16),
    )
    assert collect_sorted_by_id(groups_df) == brute_force_deduplicate(texts, 4)


def test_leader_of_singleton_cluster_retains_its_edges(spark):
    long_text = generate_text(1, 150)
    short_text = generate_text(2, 50)
    low_threshold_config = MatchConfig(threshold=0.2, bands=128, band_rows=1)
    rows = collect_sorted_by_id(
        near_duplicate_groups(
            corpus(spark, [long_text, short_text, f"{long_text} {short_text}"]),
            low_threshold_config,
        )
    )
    assert [row["component_id"] for row in rows] == [0, 0, 0]


def test_sample_corpus_groups_match_sql_reference(spark):
    db = duckdb.connect()
    db.read_parquet(f"{data_dir('sf0.01')}/documents.parquet").create_view("documents")
    expected = db.sql(
        plain_sql.load(Path(llm.__file__).parent)["near_duplicate_groups"]
    ).to_arrow_table()
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir("sf0.01")), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (-3, text + " more"),
        (-3, text + " more"),
        (9, other_text),
        (None, other_text),
        (10, None),
        (11, None),
    ]
    docs_df = add_conflicting_columns(
        corpus(spark, [row[1] for row in rows], [row[0] for row in rows]),
        "kept",
        "count",
        "row",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["kept"]) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(doc_id, "kept") for doc_id in (-3, 9, 10, 11, None)]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(corpus(spark, [])).collect() == []


@pytest.mark.parametrize("union", [5, 40, 2000])
def test_sketches_estimate_jaccard_similarity_across_set_sizes(union):
    elements = np.random.default_rng(union).integers(0, 2**63, (400, union), np.uint64)
    full_sketches = sketch_sets(list(elements), 128)
    subset_sketches = sketch_sets(list(elements[:, : union * 4 // 5]), 128)
    match_counts = (full_sketches == subset_sketches).sum(axis=1)
    assert match_counts.mean() / 128 == pytest.approx(0.8, abs=0.01)
    assert (
        match_counts.var() < 1.15 * 128 * 0.8 * 0.2
        and match_counts.min() >= min_matching_coordinates(128, 0.8, 1e-9) > 60
    )
    assert (
        (full_sketches == subset_sketches)
        .reshape(400, 32, 4)
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_singleton_set_fills_every_sketch_coordinate():
    first_sketch, second_sketch = sketch_sets(
        [np.array([1], np.uint64), np.array([2], np.uint64)], 128
    )
    assert not (first_sketch == second_sketch).any()


def test_intersection_sizes_are_exact_for_large_sets():
    sets = [
        np.arange(start, stop, dtype=np.uint64)
        for start, stop in ((0, 20_000), (5000, 21_000), (7, 7))
    ]
    assert pairwise_intersection_sizes(sets).tolist() == [
        [20_000, 15_000, 0],
        [15_000, 16_000, 0],
        [0, 0, 0],
    ]


def test_tiles_have_bounded_size_and_cover_each_left_right_pair_once(spark):
    input_df = spark.range(400).selectExpr(
        "id % 2 AS group", "id AS doc_id", "id < 80 AS is_left", "0.05D AS load"
    )
    tiles = assign_tiles(input_df).toPandas()
    pairs = tiles[tiles["is_left"]].merge(tiles[~tiles["is_left"]], on="tile")
    assert tiles.groupby("tile").size().max() < 70
    assert (
        len(pairs)
        == len(pairs.drop_duplicates(["doc_id_x", "doc_id_y"]))
        == 2 * 40 * 160
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:], strict=False), (201, 200), (300, 300)], "a long, b long"
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 100), 0
    ) | {201: 200}
