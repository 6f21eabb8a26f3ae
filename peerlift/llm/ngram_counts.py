"""Corpus n-gram counts, stored in a log-frequency Bloom filter partitioned into slices.

Text is tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. Each n-gram is keyed
by a 64-bit hash. Tasks pre-aggregate and compress their counts before the shuffle, so a frequent n-gram costs
one entry per task. The number of slices scales with the measured corpus size, which bounds task memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerlift.llm.batches import to_list_array, slices
from peerlift.llm.columns import whole_text
from peerlift.llm.log_bloom import build_slice, slice_ids
from peerlift.llm.packing import pack, pack_keys, unpack_all, unpack_keys
from peerlift.llm.words import rehash, run_starts, word_hashes
from peerlift.sources.scratch import materialize

TEXT_BYTES_PER_SLICE = 8 << 20

_START, _END = np.uint64(1), np.uint64(2)
_TEXT_SLICES_PER_PACKET = 16


@dataclass(frozen=True)
class NgramCounts:
    """N-gram statistics. ``slices`` has one row per ``slice``, with filter ``bits``, ``words`` and exact ``counts``."""

    slices: DataFrame
    n_slices: int
    order: int
    n_texts: int
    n_tokens: int
    n_words: int
    filter_bytes: int

    def vocabulary(self) -> DataFrame:
        """Return the hash (``word``) and exact ``count`` of every training token."""
        return self.slices.selectExpr(
            "inline(arrays_zip(words, counts)) AS (word, count)"
        )


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all tokens, including end tokens, and each text's offsets into them."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], _END), offsets + np.arange(len(offsets))


def iter_ngram_keys(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each token, for n from 1 to ``order``."""
    yield (keys := tokens)
    for context_len in range(1, order):
        yield (
            keys := rehash(
                rehash(lag_values(keys, offsets, _START), context_len) ^ tokens
            )
        )


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a key matrix and each text's offsets. Row n holds the key of the (n+1)-gram ending at each token."""
    tokens, offsets = token_keys(texts)
    return np.stack(list(iter_ngram_keys(tokens, offsets, order))), offsets


def partition_by_slice(
    sorted_keys: np.ndarray, n_slices: int
) -> tuple[np.ndarray, list[slice]]:
    """Partition sorted keys by filter slice, returning the slice ids and the index range of each."""
    ids = slice_ids(sorted_keys, n_slices)
    starts = run_starts(ids)
    return ids[starts], [slice(*bounds) for bounds in pairwise([*starts, len(ids)])]


def lag_values(
    values: np.ndarray, offsets: np.ndarray, fill_value: object
) -> np.ndarray:
    """Lag values by one token within each text, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def count_ngrams(
    docs: DataFrame, order: int = 2, bytes_per_slice: int = TEXT_BYTES_PER_SLICE
) -> NgramCounts:
    """Count all n-grams of up to ``order`` tokens. Every row is included; a null text yields only an end token."""
    texts = docs.select(whole_text().alias("text"))
    n_texts, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text) + 1), 1)"
    ).first()
    n_slices = math.ceil(n_bytes / bytes_per_slice)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_matrices = (
            ngram_keys(batch["text"][span], order)[0]
            for batch in batches
            for span in slices(batch["text"])
        )
        for chunk in batched(key_matrices, _TEXT_SLICES_PER_PACKET):
            for n in range(order):
                yield _partial_counts(
                    np.concatenate([keys[n] for keys in chunk]),
                    n_slices,
                    are_words=n == 0,
                )

    partials = texts.mapInArrow(
        count_partition, "slice int, are_words boolean, keys binary, counts binary"
    )
    schema = "slice int, bits binary, words array<long>, counts array<long>"
    filter_slices = partials.groupBy("slice").applyInArrow(_build_slice_table, schema)
    materialized = materialize(
        filter_slices.selectExpr("*", "octet_length(bits) AS n_bytes")
    )
    n_tokens_sql = "sum(aggregate(counts, 0L, (total, count) -> total + count))"
    totals = materialized.selectExpr(
        n_tokens_sql, "sum(size(counts))", "sum(n_bytes)"
    ).first()
    return NgramCounts(
        materialized, n_slices, order, n_texts, *(total or 0 for total in totals)
    )


def _partial_counts(keys: np.ndarray, n_slices: int, are_words: bool) -> pa.RecordBatch:
    """Return one row per slice with its distinct keys and their counts, both packed."""
    keys.sort()
    starts = run_starts(keys)
    unique_keys = keys[starts]
    counts = np.diff(starts, append=len(keys)).astype(np.uint32)
    ids, spans = partition_by_slice(unique_keys, n_slices)
    return pa.record_batch(
        {
            "slice": ids,
            "are_words": np.full(len(ids), are_words),
            "keys": pa.array(
                (pack_keys(unique_keys[span]) for span in spans), pa.binary()
            ),
            "counts": pa.array((pack(counts[span]) for span in spans), pa.binary()),
        }
    )


def _merge_counts(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = unpack_all(partials["keys"], unpack_keys)
    counts = unpack_all(partials["counts"]).astype(np.uint32)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _build_slice_table(partials):
    words, counts = _merge_counts(partials.filter(partials["are_words"]))
    offsets = np.array([0, len(words)])
    return pa.table(
        {
            "slice": partials["slice"][:1],
            "bits": [build_slice(*_merge_counts(partials))],
            "words": to_list_array(words.view(np.int64), offsets),
            "counts": to_list_array(counts, offsets),
        }
    )
