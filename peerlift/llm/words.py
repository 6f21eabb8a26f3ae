"""Tokenisation and hashing for batches of text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from peerlift.llm.batches import to_binary_array, flatten_bytes, sizes_to_offsets

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps every other byte to a space.
NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def normalise_text(texts: pa.Array) -> pa.Array:
    """Apply ``NORMALISATION_TABLE`` to each text, preserving byte offsets."""
    data, offsets = flatten_bytes(texts)
    normalised = np.frombuffer(data.tobytes().translate(NORMALISATION_TABLE), np.uint8)
    return to_binary_array(normalised, offsets).view(pa.large_string())


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(non_empty).dictionary_encode(),
        sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def hash_values(values: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise with ``split_words`` and return a 64-bit hash of each word, with per-text offsets."""
    words, offsets = split_words(texts)
    return (
        hash_values(words.dictionary.cast(pa.large_binary()).to_pylist())[
            words.indices.to_numpy()
        ],
        offsets,
    )


def rehash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Rehash 64-bit values with the given seed, using the SplitMix64 constants."""
    mixed = values + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_first)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def byte_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's byte trigrams as a flat array of big-endian integers, with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    data_u32 = data.astype(np.uint32)
    codes = data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    boundary_indices = np.concatenate([offsets - 1, offsets - 2])
    valid_codes = np.delete(
        codes,
        boundary_indices[(boundary_indices >= 0) & (boundary_indices < len(codes))],
    )
    return valid_codes, sizes_to_offsets(np.maximum(np.diff(offsets) - 2, 0))
