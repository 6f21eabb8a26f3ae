"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing the keys.

A count is quantised to the level ``1 + floor(log2(count))``, and the key is inserted once for each level
up to its own. A lookup probes levels 1, 2, ... until one is absent. The level is never underestimated,
and each additional level of overestimation is about a hundred times less likely than the previous one.

The filter is partitioned by key into slices, each sized for its own entries, so slices are built
independently and the error rate does not depend on data volume.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from peerlift.llm.words import rehash

_BITS_PER_ENTRY, _HASHES = 10, 5
_MAX_LEVEL = 63


def slice_ids(keys: np.ndarray, n_slices: int) -> np.ndarray:
    """Return the slice id of each 64-bit key. The mapping preserves sort order."""
    return ((keys >> 32) * np.uint64(n_slices) >> 32).astype(np.int32)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the log-frequency level of each count. A count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Estimate a count for each level as the geometric mean of its minimum and maximum counts."""
    return np.sqrt(np.exp2(levels - 1.0) * (np.exp2(levels, dtype=np.float64) - 1))


def _bit_positions(
    keys: np.ndarray, level: int, n_bits: np.ndarray | np.uint64
) -> Iterator[np.ndarray]:
    hashed = rehash(keys, level)
    probe_hash = (hashed >> 32).astype(np.uint32)
    stride = hashed.astype(np.uint32)
    for _ in range(_HASHES):
        yield (probe_hash * n_bits >> 32).view(np.int64)
        probe_hash += stride


def build_slice(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build the packed bit array for one slice from distinct keys and their counts."""
    levels = quantise(counts)
    bits = np.zeros((int(levels.sum()) * _BITS_PER_ENTRY // 64 + 1) * 64, bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for positions in _bit_positions(keys, level, np.uint64(len(bits))):
            bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class LogBloomFilter:
    """A log-frequency Bloom filter stored as concatenated slices and their byte offsets."""

    data: np.ndarray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key with successive membership probes."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        key_slices = slice_ids(unique_keys, len(self.offsets) - 1)
        byte_offsets = self.offsets[key_slices]
        n_bits = (8 * np.diff(self.offsets)).astype(np.uint64)[key_slices]
        key_levels = np.zeros(len(unique_keys), np.int8)
        active_indices = np.flatnonzero(n_bits)
        for level in range(1, _MAX_LEVEL + 1):
            if not len(active_indices):
                break
            is_present = np.ones(len(active_indices), np.uint8)
            starts = byte_offsets[active_indices]
            for positions in _bit_positions(
                unique_keys[active_indices], level, n_bits[active_indices]
            ):
                is_present &= self.data[starts + (positions >> 3)] >> (
                    positions.astype(np.uint8) & 7
                )
            active_indices = active_indices[is_present.view(bool)]
            key_levels[active_indices] = level
        return key_levels[inverse]
