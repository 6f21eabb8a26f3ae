"""SentencePiece model loading, and pre-tokenization of text at boundaries that no piece can span."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from peerlift.llm.batches import to_binary_array, flatten_bytes

SPACE_MARK = "▁"
MAX_MODEL_BYTES = 32 << 20

_ENTRY_BYTES, _CHARACTER_BYTES = 130, 4

# Piece types and field numbers of the public SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_SPACE_AS_SUFFIX = 24
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and types, indexed by id. The space marker (U+2581) is stored as a plain space."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    end_id: int
    unknown_surface: bytes

    def normal_ids(self) -> dict[str, int]:
        """Map each normal piece (one that text can be split into) to its id."""
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.types[i] == NORMAL
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its byte-fallback id, used for out-of-vocabulary characters."""
        return {
            int(piece[1:-1], 16): i
            for i, piece in enumerate(self.pieces)
            if self.types[i] == BYTE
        }


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Read a model file from any store that Spark reads; by default ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    path = path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"length <= {MAX_MODEL_BYTES}")
        .select("content")
        .take(2)
    )
    if len(files) != 1:
        raise ValueError(
            f"{path} is not one model file of at most {MAX_MODEL_BYTES} bytes"
        )
    return parse_model(bytes(files[0].content))


def parse_model(content: bytes) -> PieceModel:
    """Parse a model, rejecting any that normalizes text or lacks byte fallback, since results would not be exact."""
    fields = list(_iter_protobuf_fields(content))
    entries = [
        dict(_iter_protobuf_fields(body)) for number, body in fields if number == _PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(
            _iter_protobuf_fields(
                b"".join(body for number, body in fields if number == spec_field)
            )
        )
        for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    model = PieceModel(
        pieces=[entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries],
        scores=[entry.get(_SCORE, 0.0) for entry in entries],
        types=[entry.get(_TYPE, NORMAL) for entry in entries],
        end_id=trainer.get(_END_ID, 2),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
    )
    requirements = {
        "no character mapping": not normalizer.get(_CHARACTER_MAP)
        and not denormalizer.get(_CHARACTER_MAP),
        "spaces kept as they are": not normalizer.get(_SQUEEZE_SPACES, 1)
        and normalizer.get(_ESCAPE_SPACES, 1),
        "a space before the text": normalizer.get(_DUMMY_PREFIX, 1)
        and not trainer.get(_SPACE_AS_SUFFIX),
        "byte fallback": len(model.byte_ids()) == 256,
        "an end id": model.end_id < len(entries),
        "no user-defined or unused pieces": set(model.types)
        <= {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer model must have {', '.join(unmet)}")
    return model


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield (field number, value) pairs from a protobuf message of varint, float and length-delimited fields."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 5:
            (value,), pos = struct.unpack_from("<f", message, pos), pos + 4
        else:
            value, pos = _read_varint(message, pos)
            if tag & 7 == 2:
                value, pos = message[pos : pos + value], pos + value
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


class PreTokenizer:
    """Splits texts at boundaries that no piece can span, so that each segment can be tokenized independently.

    A boundary falls between two characters whose adjoining bytes are never adjacent in any piece. This separates
    words from each other and from punctuation, which keeps the number of distinct segments small.
    """

    def __init__(self, model: PieceModel) -> None:
        self.parts = np.ones((256, 256), bool)
        self.parts[:, 0x80:0xC0] = False
        for piece in model.normal_ids():
            for left, right in pairwise(piece.encode()):
                self.parts[left, right] = False

    def __call__(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the distinct segments, each segment's dictionary index, and each text's offsets into the indices.

        As in SentencePiece, a space is prepended to each non-empty text.
        """
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        data, offsets = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.parts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = (
            to_binary_array(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        return (
            segments.dictionary.to_pylist(),
            segments.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )


class WordCache(dict):
    """Memoizes a function of strings, using approximately ``max_bytes`` of memory at most.

    When full, it evicts the newest half: frequent strings tend to be seen early, so they stay cached.
    """

    def __init__(
        self, compute: Callable[[str], object], max_bytes: int = 56 << 20
    ) -> None:
        self.compute = compute
        self.max_bytes = max_bytes
        self.held = 0

    def __missing__(self, word: str) -> object:
        if self.held > self.max_bytes:
            while self.held > self.max_bytes // 2:
                self.held -= _ENTRY_BYTES + _CHARACTER_BYTES * len(self.popitem()[0])
        self.held += _ENTRY_BYTES + _CHARACTER_BYTES * len(word)
        value = self[word] = self.compute(word)
        return value
