from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from peerlift.llm import batches, queries, routed_probes
from peerlift.llm.lm_scoring import score_texts
from peerlift.llm.log_bloom import LogBloomFilter, build_slice, dequantise, quantise
from peerlift.llm.ngram_counts import count_ngrams
from peerlift.llm.packing import pack, pack_keys, unpack, unpack_keys
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_sorted_by_id,
    corpus,
    lower_ascii,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir

END = None


def tokens(text):
    return [*WORD_PATTERN.findall(lower_ascii(text)), END]


def baselines(texts, train_texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        {
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "base_score": pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in doc_tokens
                ),
                rel=1e-10,
            ),
        }
        for doc_tokens in map(tokens, texts)
    ]


def select_baseline_fields(rows):
    return [
        {name: row[name] for name in ("n_tokens", "n_known", "base_score")}
        for row in rows
    ]


def generate_markov_text(seed, n_words=200):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word_id = (7 * word_id + rng.randrange(3)) % 50
        words.append(f"w{word_id}")
    return " ".join(words)


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = rng.zipf(2, len(keys))
    data = np.frombuffer(build_slice(keys, counts), np.uint8)
    bloom = LogBloomFilter(data, np.array([0, len(data)]))
    level_errors = bloom.levels(keys) - quantise(counts)
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.015
        and (bloom.levels(absent_keys) > 0).mean() < 0.015
    )
    assert np.abs(np.log2(dequantise(quantise(counts)) / counts)).max() <= 0.5


def test_broadcast_and_routed_probes_give_same_scores_and_exact_baselines(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 300, 2000) for seed in range(20)),
        generate_markov_text(1, 20_000),
        "end </s>",
        "end </s>",
    ]
    texts = [*train_texts, generate_text(99, 300), "unseen"]
    model = count_ngrams(corpus(spark, train_texts), order=3, bytes_per_slice=20_000)
    docs_df = add_conflicting_columns(corpus(spark, texts), "score", "row", "levels")
    broadcast_rows = collect_sorted_by_id(score_texts(docs_df, model))
    assert model.n_slices > 3 and select_baseline_fields(broadcast_rows) == baselines(
        texts, train_texts
    )
    assert all(-math.inf < row["score"] < 0 for row in broadcast_rows)
    assert_same_rows(
        score_texts(docs_df, model, max_filter_bytes=0, max_frequent_words=60),
        broadcast_rows,
    )


def test_model_learns_word_order_and_approximates_exact_bigram_score(spark):
    train_texts = [generate_markov_text(seed) for seed in range(60)]
    held_out_text = generate_markov_text(1000)
    shuffled_text = " ".join(random.Random(0).sample(held_out_text.split(), 200))
    ordered_row, shuffled_row = collect_sorted_by_id(
        score_texts(
            corpus(spark, [held_out_text, shuffled_text]),
            count_ngrams(corpus(spark, train_texts)),
        )
    )
    assert ordered_row["base_score"] == pytest.approx(shuffled_row["base_score"])
    assert (
        ordered_row["score"] > ordered_row["base_score"] + 100
        and shuffled_row["score"] < shuffled_row["base_score"]
    )

    def get_bigrams(text):
        return zip([END, *tokens(text)], tokens(text), strict=False)

    unigram_counts = Counter(token for text in train_texts for token in tokens(text))
    bigram_counts = Counter(
        bigram for text in train_texts for bigram in get_bigrams(text)
    )
    exact_score = 0
    for prev_token, token in get_bigrams(held_out_text):
        weight = 0.5 * unigram_counts[prev_token] / (unigram_counts[prev_token] + 10)
        unigram_prob = (unigram_counts[token] + 0.1) / (unigram_counts.total() + 5.2)
        exact_score += math.log10(
            weight * bigram_counts[prev_token, token] / unigram_counts[prev_token]
            + (1 - weight) * unigram_prob
        )
    assert abs(ordered_row["score"] - exact_score) / 201 < 0.15


def test_handles_empty_tables_and_null_or_duplicate_ids(spark):
    empty_model = count_ngrams(corpus(spark, []))
    assert score_texts(corpus(spark, []), empty_model).collect() == []
    rows = collect_sorted_by_id(
        score_texts(corpus(spark, ["a b", "a b", None], [1, 1, None]), empty_model)
    )
    assert [tuple(row.values()) for row in rows] == [
        (1, 3, 0, 0, 0),
        (1, 3, 0, 0, 0),
        (None, 1, 0, 0, 0),
    ]


def test_sample_corpus_split_and_baselines_match_reference(spark):
    docs = read_sample_rows("documents")
    held_out_flags = [zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0 for doc in docs]
    train_texts = [
        doc["text"]
        for doc, is_held_out in zip(docs, held_out_flags, strict=True)
        if not is_held_out
    ]
    rows = collect_sorted_by_id(
        queries.language_model_scores(spark, data_dir("sf0.001"))
    )
    assert [row["held_out"] for row in rows] == held_out_flags
    assert {row["train_tokens"] for row in rows} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert select_baseline_fields(rows) == baselines(
        [doc["text"] for doc in docs], train_texts
    )


def test_routed_probes_shuffle_blocks_instead_of_tokens(spark, monkeypatch, plans_to):
    train_texts = [generate_text(seed, 300, 2000) for seed in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *train_texts,
        *(generate_text(seed, 300) for seed in range(50, 90)),
    ]
    docs_df = corpus(spark, texts, [i % 7 or None for i in range(len(texts))])
    model = count_ngrams(corpus(spark, train_texts), bytes_per_slice=10_000)
    expected_df = score_texts(docs_df, model)
    plans_to(expected_df)
    monkeypatch.setattr(batches, "SLICE_SIZE", 500)
    monkeypatch.setattr(routed_probes, "_TEXT_SLICES_PER_BLOCK", 5)
    monkeypatch.setattr(routed_probes, "_PROBES_PER_GROUP", 2000)
    routed_df = score_texts(docs_df, model, max_filter_bytes=0)
    assert "hashpartitioning(row" not in plans_to(routed_df)
    assert routed_df.dtypes == expected_df.dtypes
    assert_same_rows(routed_df, expected_df)
    assert score_texts(corpus(spark, []), model, max_filter_bytes=0).collect() == []


def test_routed_probes_handle_empty_filter_slices(spark):
    model = count_ngrams(corpus(spark, ["a " * 50]), bytes_per_slice=5)
    docs_df = corpus(spark, ["a a b", generate_text(1, 99)])
    assert_same_rows(
        score_texts(docs_df, model, max_filter_bytes=0), score_texts(docs_df, model)
    )


def test_packing_keys_and_counts_is_lossless_and_halves_size():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 2**64, 500_000, np.uint64)
    counts = rng.zipf(3, 500_000)
    for values in (keys, np.sort(keys), keys[:0], counts.astype(np.uint64)):
        assert np.array_equal(
            unpack_keys(pack_keys(values)), values
        ) and np.array_equal(unpack(pack(values)), values)
    assert len(pack_keys(np.sort(keys))) + len(pack(counts)) < 6.5 * len(keys)
