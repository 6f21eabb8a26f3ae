"""Compact binary encoding of integer arrays, for shuffles that would otherwise be larger than the corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_BYTE_WIDTH = 8


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers by splitting them into byte planes, dropping unused planes and applying zstd."""
    n_planes = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, _BYTE_WIDTH)
        .T[:n_planes]
        .tobytes()
    )
    return (
        bytes([n_planes])
        + len(values).to_bytes(4)
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack(data: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into unsigned 64-bit integers."""
    n_planes = data[0]
    size = int.from_bytes(data[1:5])
    values = np.zeros((size, _BYTE_WIDTH), np.uint8)
    values[:, :n_planes] = (
        np.frombuffer(pa.decompress(data[5:], n_planes * size, "zstd"), np.uint8)
        .reshape(n_planes, size)
        .T
    )
    return values.view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress 64-bit hashes. Deltas are small when the keys are sorted."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    """Decode the output of ``pack_keys`` into the original hashes."""
    return np.cumsum(unpack(data), dtype=np.uint64)


def unpack_all(
    column: pa.ChunkedArray, unpack_fn: Callable[[bytes], np.ndarray] = unpack
) -> np.ndarray:
    """Unpack every array in a column and concatenate the results."""
    return np.concatenate(
        [np.empty(0, np.uint64), *(unpack_fn(value.as_py()) for value in column)]
    )
