"""Score texts against a partitioned n-gram model that is too large to broadcast.

Texts are stored as blocks of packed tokens. Each block probes the model slices with its distinct n-gram keys
in sorted order, and results are returned in the same order without the keys. This avoids creating a row per
token or shuffling raw text, and a frequent n-gram costs only one probe per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import ArrayType, StructType

from peerlift.llm.batches import to_list_array, sizes_to_offsets, slices
from peerlift.llm.log_bloom import LogBloomFilter
from peerlift.llm.ngram_counts import (
    NgramCounts,
    partition_by_slice,
    iter_ngram_keys,
    token_keys,
)
from peerlift.llm.packing import pack, pack_keys, unpack, unpack_all, unpack_keys
from peerlift.llm.words import sorted_unique
from peerlift.session import release_shuffles
from peerlift.sources.scratch import materialize

_TEXT_SLICES_PER_BLOCK = 16
_PROBES_PER_GROUP = 4_000_000


def score_with_partitioned_model(
    texts: DataFrame, model: NgramCounts, schema: str, score: Callable[..., Sequence]
) -> DataFrame:
    """Score each text and return its ``doc_id`` with the columns in ``schema``.

    ``score(counts, levels, offsets)`` computes those columns for a batch of texts, from each token's exact count
    and the levels of the n-grams ending at that token.
    """
    order = model.order
    n_slices = model.n_slices
    id_field = texts.schema["doc_id"]
    output_schema = StructType([id_field, *StructType.fromDDL(schema)])

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from _build_probes(batch.slice(i, 1), order, n_slices)

    def score_block(block, results):
        counts, levels, offsets = _align_results_to_tokens(block, results, order)
        chunk_scores = []
        for chunk in slices(to_list_array(counts, offsets)):
            bounds = offsets[chunk.start : chunk.stop + 1]
            chunk_scores.append(
                score(
                    counts[bounds[0] : bounds[-1]],
                    levels[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                )
            )
        columns = map(np.concatenate, zip(*chunk_scores, strict=True))
        return pa.table(
            [block["ids"].combine_chunks().flatten(), *columns],
            names=output_schema.names,
        )

    release_shuffles(texts.sparkSession)
    block_schema = StructType.fromDDL(
        "n_tokens long, words binary, tokens binary, sizes binary"
    )
    blocks = texts.mapInArrow(
        _encode_blocks, block_schema.add("ids", ArrayType(id_field.dataType))
    )
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
    # The input may be far larger than the training data, so salt each slice to split its probes across groups.
    n_probes = order * (blocks.agg(F.sum("n_tokens")).first()[0] or 1)
    n_salts = math.ceil(n_probes / (n_slices * _PROBES_PER_GROUP))
    probes = blocks.drop("ids").mapInArrow(
        generate_probes, "block long, length int, slice int, keys binary"
    )
    probes = probes.withColumn("salt", expr(f"int(pmod(xxhash64(block), {n_salts}))"))
    salted_slices = model.slices.withColumn(
        "salt", expr(f"explode(sequence(0, {n_salts - 1}))")
    )
    cogrouped = probes.groupBy("slice", "salt").cogroup(
        salted_slices.groupBy("slice", "salt")
    )
    results = materialize(
        cogrouped.applyInArrow(
            _lookup_probes,
            "block long, length int, slice int, levels binary, exact binary",
        )
    )
    release_shuffles(texts.sparkSession)
    return (
        blocks.groupBy("block")
        .cogroup(results.groupBy("block"))
        .applyInArrow(score_block, output_schema)
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block of texts as one row. Frequent words get the lowest ids for better compression."""
    tokenized = (
        (batch["doc_id"][chunk], *token_keys(batch["text"][chunk]))
        for batch in batches
        for chunk in slices(batch["text"])
    )
    for block_chunks in batched(tokenized, _TEXT_SLICES_PER_BLOCK):
        ids, keys, offsets = zip(*block_chunks, strict=True)
        words, tokens, counts = np.unique(
            np.concatenate(keys), return_inverse=True, return_counts=True
        )
        by_frequency = np.argsort(-counts, kind="stable")
        sizes = np.concatenate([np.diff(bounds) for bounds in offsets])
        yield pa.record_batch(
            {
                "n_tokens": [len(tokens)],
                "words": [pack_keys(words[by_frequency])],
                "tokens": [pack(np.argsort(by_frequency)[tokens])],
                "sizes": [pack(sizes)],
                "ids": to_list_array(pa.concat_arrays(ids), np.array([0, len(sizes)])),
            }
        )


def _decode_block(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, tokens, sizes = (
        block[name][0].as_py() for name in ("words", "tokens", "sizes")
    )
    return unpack_keys(words)[unpack(tokens)], sizes_to_offsets(
        unpack(sizes).view(np.int64)
    )


def _build_probes(
    block: pa.RecordBatch, order: int, n_slices: int
) -> Iterator[pa.RecordBatch]:
    for length, keys in enumerate(
        iter_ngram_keys(*_decode_block(block), order), start=1
    ):
        distinct_keys = sorted_unique(keys)
        slice_ids, indices_by_slice = partition_by_slice(distinct_keys, n_slices)
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(slice_ids)),
                "length": np.full(len(slice_ids), length, np.int32),
                "slice": slice_ids,
                "keys": pa.array(
                    (pack_keys(distinct_keys[indices]) for indices in indices_by_slice),
                    pa.binary(),
                ),
            }
        )


def _lookup_probes(probes, model_slice):
    """Look up each probe row's keys in one model slice, returning their levels and, for unigrams, exact counts."""
    bits = np.frombuffer(b"".join(model_slice["bits"].to_pylist()), np.uint8)
    bloom = LogBloomFilter(bits, np.array([0, len(bits)]))
    # Append a zero-count sentinel for searches that land past the last word.
    words, counts = (
        np.append(model_slice[name].combine_chunks().flatten().to_numpy(), 0)
        for name in ("words", "counts")
    )
    words = words.view(np.uint64)
    levels = []
    exact_counts = []
    for length, packed in zip(
        probes["length"].to_pylist(), probes["keys"], strict=True
    ):
        keys = unpack_keys(packed.as_py())
        levels.append(pack(bloom.levels(keys)))
        unigram_keys = keys if length == 1 else keys[:0]
        positions = np.searchsorted(words[:-1], unigram_keys)
        exact_counts.append(
            pack(np.where(words[positions] == unigram_keys, counts[positions], 0))
        )
    results = probes.select(["block", "length", "slice"]).append_column(
        "levels", pa.array(levels, pa.binary())
    )
    return results.append_column("exact", pa.array(exact_counts, pa.binary()))


def _align_results_to_tokens(
    block: pa.Table, results: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the exact count per token, a row of n-gram levels per token, and the text offsets."""
    tokens, offsets = _decode_block(block)
    levels = np.empty((len(tokens), order), np.int8)
    for length, keys in enumerate(iter_ngram_keys(tokens, offsets, order), start=1):
        ngram_results = results.filter(results["length"].to_numpy() == length).sort_by(
            "slice"
        )
        inverse = np.unique(keys, return_inverse=True)[1]
        levels[:, length - 1] = unpack_all(ngram_results["levels"]).astype(np.int8)[
            inverse
        ]
        if length == 1:
            counts = unpack_all(ngram_results["exact"]).view(np.int64)[inverse]
    return counts, levels, offsets
