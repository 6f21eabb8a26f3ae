from __future__ import annotations

import hashlib
import random
import re

import pytest

from peerlift.llm import queries
from peerlift.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    corpus,
    lower_ascii,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import data_dir

PLAIN_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_contamination(text, items, window_words=10):
    """Return the word count, the positions of matched words and the IDs of matched benchmark items."""
    words = PLAIN_WORD_PATTERN.findall(lower_ascii(text))
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = PLAIN_WORD_PATTERN.findall(lower_ascii(item_text))
        ngram_size = min(window_words, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(words) if ngram_size else 0):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(map(str, matched_ids - {None}))


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_window_bytes", [1_000_000, 500])
def test_hits_match_brute_force_with_single_or_multiple_automata(
    spark, max_window_bytes
):
    rng = random.Random(2)

    def generate_noisy_text(word_count):
        return "".join(
            rng.choice(["a", "A", "é", "É", "😀1"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(word_count)
        )

    items = [
        (item_id, generate_noisy_text(rng.randrange(3, 12)))
        for item_id in (2, 9, 10, 10, None, *range(100, 110))
    ]
    items += [(20, None), (21, "?!"), (22, items[0][1]), items[1]]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_noisy_text(rng.randrange(80)) for _ in range(200)),
        generate_noisy_text(30_000),
    ]
    docs_df = add_conflicting_columns(corpus(spark, texts), "hit_spans", "N_HIT")
    result_df = find_contamination(
        docs_df,
        benchmark(spark, items),
        window_words=4,
        max_window_bytes=max_window_bytes,
    )
    for text, row in zip(texts, collect_sorted_by_id(result_df), strict=True):
        n_words, hit_positions, item_ids = brute_force_contamination(text, items, 4)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert row["contaminated"] == bool(hit_positions)
        words = list(PLAIN_WORD_PATTERN.finditer(lower_ascii(text)))
        assert {
            i
            for span in row["hit_spans"]
            for i in range(span["first_word"], span["end_word"])
        } == hit_positions
        for span in row["hit_spans"]:
            assert span["start"] == words[span["first_word"]].start()
            assert span["end"] == words[span["end_word"] - 1].end()


def test_matches_questions_and_answers_separately_on_word_boundaries(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "Who wrote it?", "Nobody did")],
        "item_id string, question string, answer string",
    )
    docs_df = corpus(
        spark,
        [
            "Émile: WHO... wrote—it? Who wrote it",
            "So nobody did.",
            "wrote it nobody",
            "nobody didn't",
        ],
    )
    rows = collect_sorted_by_id(
        find_contamination(
            docs_df, benchmark_df, fields=("question", "answer"), window_words=3
        )
    )
    passages = [
        [row["text"][span["start"] : span["end"]] for span in row["hit_spans"]]
        for row in rows
    ]
    assert passages == [["Who wrote it"], ["nobody did"], [], []]


def test_drop_contaminated_preserves_clean_rows(spark):
    item_text = generate_text(1, 30)
    docs_df = add_conflicting_columns(
        corpus(
            spark,
            [
                None,
                generate_text(2, 9) + " " + item_text[-90:],
                " ".join(item_text.split()[:9]),
            ],
        ),
        "contaminated",
    )
    assert collect_sorted_by_id(
        drop_contaminated(docs_df, benchmark(spark, [(1, item_text)]))
    ) == collect_sorted_by_id(docs_df.filter("doc_id <> 1"))
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 3
    assert (
        drop_contaminated(corpus(spark, []), benchmark(spark, [(1, item_text)])).count()
        == 0
    )


def test_sample_corpus_overlap_matches_brute_force(spark):
    items = [(item["item_id"], item["text"]) for item in read_sample_rows("benchmark")]
    rows = collect_sorted_by_id(queries.benchmark_overlap(spark, data_dir("sf0.001")))
    assert any(row["contaminated"] for row in rows)
    for doc, row in zip(read_sample_rows("documents"), rows, strict=True):
        n_words, hit_positions, item_ids = brute_force_contamination(doc["text"], items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert list(row.values())[:6] == [
            doc["doc_id"],
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ]
