"""Score texts with an n-gram model whose counts come from a log-frequency Bloom filter.

A token's probability starts from its add-0.1 unigram estimate and is interpolated with the relative frequency
for each longer context, using a weight that grows with the context's count up to 0.5. An n-gram's count is
capped at the counts of its prefix and suffix, which removes many of the filter's false positives.

The filter is broadcast when its measured size allows. A larger one stays partitioned into slices, and the
probes are shuffled to them (``routed_probes``), giving the same scores. An exact unigram baseline is returned
alongside the model's score. With a broadcast filter, the few words above a fixed relative frequency are also
broadcast, and all other words are joined. Otherwise the slices return exact counts with their probe results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10, monotonically_increasing_id

from peerlift.llm.batches import (
    with_batch_columns,
    to_list_array,
    sizes_to_offsets,
    segment_sums,
    broadcast_model,
)
from peerlift.llm.columns import whole_text
from peerlift.llm.log_bloom import LogBloomFilter, dequantise
from peerlift.llm.ngram_counts import NgramCounts, ngram_keys, lag_values
from peerlift.llm.routed_probes import score_with_partitioned_model
from peerlift.sources.scratch import materialize

MAX_FILTER_BYTES = 256 << 20
MAX_FREQUENT_WORDS = 4_000_000

_PSEUDO_COUNT = 0.1
_CONTEXT_WEIGHT, _HALF_WEIGHT_COUNT = 0.5, 10.0


@dataclass(frozen=True)
class _ProbabilityEstimator:
    """Converts n-gram counts to probabilities using the training corpus totals."""

    order: int
    n_texts: int
    unigram_mass: float

    def log_probabilities(self, levels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counts = dequantise(levels.reshape(-1, self.order).T.copy())
        probability = np.minimum((counts[0] + _PSEUDO_COUNT) / self.unigram_mass, 1)
        for length in range(1, self.order):
            context_counts = lag_values(counts[length - 1], offsets, self.n_texts)
            counts[length] = np.minimum(
                counts[length], np.minimum(context_counts, counts[length - 1])
            )
            weight = (
                _CONTEXT_WEIGHT * context_counts / (context_counts + _HALF_WEIGHT_COUNT)
            )
            probability += weight * (
                counts[length] / np.maximum(context_counts, 1) - probability
            )
        return np.log10(probability)

    def scores(
        self, counts: np.ndarray, levels: np.ndarray, offsets: np.ndarray
    ) -> list:
        """Return each text's token count, known-token count, baseline from the exact ``counts``, and model score."""
        return [
            np.diff(offsets),
            segment_sums(counts > 0, offsets),
            segment_sums(
                np.log10((counts + _PSEUDO_COUNT) / self.unigram_mass), offsets
            ),
            segment_sums(self.log_probabilities(levels, offsets), offsets),
        ]


@dataclass(frozen=True)
class _Scorer:
    """Scores texts using an estimator and exact counts for the frequent words (stored as sorted hashes)."""

    estimator: _ProbabilityEstimator
    words: np.ndarray
    counts: np.ndarray

    def __call__(
        self, tokens: np.ndarray, levels: np.ndarray, offsets: np.ndarray
    ) -> list:
        """Return each text's token count, model score, baseline (treating rare words as unseen), and rare words."""
        unique_tokens, inverse = np.unique(tokens.view(np.int64), return_inverse=True)
        indices = np.searchsorted(self.words[:-1], unique_tokens)
        exact_counts = np.where(
            self.words[indices] == unique_tokens, self.counts[indices], 0
        )[inverse]
        n_tokens, _, base_score, score = self.estimator.scores(
            exact_counts, levels, offsets
        )
        is_rare = exact_counts == 0
        return [
            n_tokens,
            score,
            base_score,
            to_list_array(
                tokens.view(np.int64)[is_rare], sizes_to_offsets(is_rare)[offsets]
            ),
        ]


def score_texts(
    docs: DataFrame,
    model: NgramCounts,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    Both scores are log10 probabilities of the whole text, including its end token; null text is treated as
    empty. Ids are passed through, so they may be null or duplicated, and other columns are ignored. A model
    trained on no text gives every token probability 1. The two limits affect the query plan, never the result.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    order = model.order
    estimator = _ProbabilityEstimator(
        order, model.n_texts, model.n_tokens + _PSEUDO_COUNT * (model.n_words + 1)
    )
    if model.filter_bytes > max_filter_bytes:
        result_schema = "n_tokens long, n_known long, base_score double, score double"
        return score_with_partitioned_model(
            texts, model, result_schema, estimator.scores
        )

    # Fewer than max_frequent_words words can have this count or more.
    count_threshold = model.n_tokens // max_frequent_words + 1
    scorer = broadcast_model(
        docs.sparkSession, _build_scorer(model, estimator, count_threshold)
    )
    bloom = broadcast_model(docs.sparkSession, _collect_bloom_filter(model))

    def score_batch(batch: pa.Array) -> list:
        keys, offsets = ngram_keys(batch, order)
        return scorer.value(keys[0], bloom.value.levels(keys.T.ravel()), offsets)

    schema = "n_tokens long, score double, base_score double, rare_words array<long>"
    scored = with_batch_columns(texts, schema, score_batch, col("text"))
    scored = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )
    rare_word_stats = (
        scored.selectExpr("row", "explode(rare_words) AS word")
        .join(model.vocabulary().filter(col("count") < count_threshold), "word")
        .groupBy("row")
        .agg(
            count("*").alias("found"),
            F.sum(log10(col("count") / _PSEUDO_COUNT + 1)).alias("gain"),
        )
    )
    return (
        scored.withColumn("n_rare", F.size("rare_words"))
        .join(rare_word_stats, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - n_rare + coalesce(found, 0) AS n_known",
            "base_score + coalesce(gain, 0) AS base_score",
            "score",
        )
    )


def _build_scorer(
    model: NgramCounts, estimator: _ProbabilityEstimator, count_threshold: int
) -> _Scorer:
    frequent_words = (
        model.vocabulary()
        .filter(col("count") >= count_threshold)
        .toArrow()
        .sort_by("word")
    )
    # Append a sentinel with count 0 so lookups past the last word stay in bounds.
    words, counts = (
        np.append(column.to_numpy(), 0) for column in frequent_words.columns
    )
    return _Scorer(estimator, words, counts)


def _collect_bloom_filter(model: NgramCounts) -> LogBloomFilter:
    sizes = np.zeros(model.n_slices, np.int64)
    for slice_id, size in model.slices.select("slice", "n_bytes").collect():
        sizes[slice_id] = size
    data = np.empty(model.filter_bytes, np.uint8)
    offsets = sizes_to_offsets(sizes)
    for slice_id, bits in model.slices.select("slice", "bits").toLocalIterator(
        prefetchPartitions=True
    ):
        data[offsets[slice_id] : offsets[slice_id + 1]] = np.frombuffer(bits, np.uint8)
    return LogBloomFilter(data, offsets)
