"""Shingle sets, fast similarity sketches, and exact intersection sizes for small blocks of sets.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sketches
match in a coordinate with probability equal to the Jaccard similarity of their sets, and the number of
matches satisfies the same Chernoff bounds as independent MinHash values, regardless of set size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from peerlift.llm.batches import sizes_to_offsets, segment_ids
from peerlift.llm.words import rehash, run_starts, sorted_unique, word_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max
_VALUE_BITS = 48
_COLUMN_BATCH_SIZE = 4096


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words, offsets = word_hashes(texts)
    remaining_words = offsets[1:][segment_ids(offsets)] - np.arange(len(words))
    shingles = rehash(words)
    for step in range(1, width):
        shingles = np.where(
            remaining_words > step, rehash(shingles + np.roll(words, -step)), shingles
        )
    shingles_by_text = (
        shingles[start:stop] for start, stop in pairwise(offsets.tolist())
    )
    return [
        sorted_unique(hashes[: max(len(hashes) - width + 1, 1)])
        for hashes in shingles_by_text
    ]


def sketch_sets(sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Return one sketch per set, as a row of ``size`` 16-bit coordinates.

    In each of the first ``size`` rounds, every element is hashed to a bin and a value, and each bin keeps the
    minimum value from the earliest round that filled it. Each later round assigns all elements to one fixed bin,
    so every bin is filled. A set is skipped once all its bins are filled, which takes one round for a large set.
    """
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    rows = segment_ids(sizes_to_offsets([len(s) for s in sets]))
    min_hashes = np.full((len(sets), size), _EMPTY_BIN)
    for round_idx in range(2 * size):
        if not len(elements):
            break
        hashes = rehash(elements, round_idx)
        bins = (
            (hashes >> _VALUE_BITS).astype(np.int64) % size
            if round_idx < size
            else round_idx - size
        )
        np.minimum.at(
            min_hashes.ravel(),
            rows * size + bins,
            hashes & (1 << _VALUE_BITS) - 1 | round_idx << _VALUE_BITS,
        )
        has_empty_bins = (min_hashes == _EMPTY_BIN).any(axis=1)[rows]
        elements = elements[has_empty_bins]
        rows = rows[has_empty_bins]
    return min_hashes.astype(np.uint16)


def min_matching_coordinates(
    size: int, similarity: float, false_negative_rate: float
) -> int:
    """Return a match-count threshold that sets with this similarity miss with probability at most ``false_negative_rate``."""

    def chernoff_bound(match_rate: float) -> float:
        outcomes = (
            (match_rate, similarity),
            (1 - match_rate, max(1 - similarity, 1e-12)),
        )
        return math.exp(
            -size
            * sum(
                observed * math.log(observed / expected)
                for observed, expected in outcomes
                if observed
            )
        )

    return sum(
        chernoff_bound(n_matches / size) <= false_negative_rate
        for n_matches in range(int(size * similarity))
    )


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of intersection sizes for all pairs of sets."""
    sizes = [len(s) for s in sets]
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    frequencies = np.diff(run_starts(elements[order]), append=len(elements))
    rows = segment_ids(sizes_to_offsets(sizes))[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    offsets = sizes_to_offsets(frequencies[frequencies > 1])
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(offsets) - 1, _COLUMN_BATCH_SIZE):
        batch_offsets = offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        membership = np.zeros((len(sets), len(batch_offsets) - 1), np.float32)
        membership[
            rows[batch_offsets[0] : batch_offsets[-1]], segment_ids(batch_offsets)
        ] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
