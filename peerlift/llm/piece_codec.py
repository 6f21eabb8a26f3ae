"""Backtracking BPE encoder and decoder that match SentencePiece's token ids exactly.

A sequence of pieces is the encoding of its text if and only if re-merging each adjacent pair from its
characters yields the same two pieces. The encoder therefore does not need to replay merges over the whole
text. It tries the longest piece at each position, then shorter ones until one is compatible with the previous
piece, and backtracks if none is. Each prefix has a unique encoding, so a position that fails once always
fails; tracking these positions in a bitset keeps the running time linear.

No shuffle is required, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import math
import re
from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from peerlift.llm.batches import (
    with_batch_columns,
    to_binary_array,
    to_list_array,
    flatten_bytes,
    sizes_to_offsets,
    broadcast_model,
)
from peerlift.llm.piece_model import (
    CONTROL,
    UNKNOWN,
    PreTokenizer,
    PieceModel,
    WordCache,
)

_NO_MERGE = -math.inf
_REPLACEMENT_CHAR = "\ufffd"
_UNDECODED_BYTE = re.compile(r"[\udc80-\udcff]")


class Encoder:
    """Encodes texts as token ids."""

    def __init__(self, model: PieceModel) -> None:
        self.ids = model.normal_ids()
        self.byte_ids = model.byte_ids()
        self.end_id = model.end_id
        self.scores = {
            piece: model.scores[piece_id] for piece, piece_id in self.ids.items()
        }
        reachable = {piece for piece in self.ids if len(self.merge(piece)) == 1}
        self.next_shorter = {
            piece: next(
                (
                    piece[:size]
                    for size in range(len(piece) - 1, 1, -1)
                    if piece[:size] in reachable
                ),
                piece[0],
            )
            for piece in reachable
            if len(piece) > 1
        }
        # Match on reversed text, so that matches ending at a position are the pieces that start there.
        self.backwards = ahocorasick.Automaton()
        for piece in sorted(reachable, key=self.ids.get):
            self.backwards.add_word(piece[::-1], piece)
        self.backwards.make_automaton()
        self.cut = PreTokenizer(model)
        self.seams = WordCache(self._seam, max_bytes=32 << 20)
        self.packed_ids = WordCache(self._packed_ids)

    def merge(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, taking the highest score first and the leftmost pair on ties."""
        parts, get_score = list(text), self.scores.get
        pair_scores = [
            get_score(left + right, _NO_MERGE) for left, right in pairwise(parts)
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], _NO_MERGE)
        return parts

    def _seam(self, pair_text: str) -> int:
        """Return the split offset if re-merging the text yields exactly two pieces, otherwise 0."""
        parts = self.merge(pair_text)
        return len(parts[0]) if len(parts) == 2 else 0

    def longest_pieces(self, word: str) -> list[str]:
        """Return the longest piece starting at each position, falling back to the single character."""
        longest, prev_pos = list(word), -1
        for reversed_pos, piece in self.backwards.iter(word[::-1]):
            if reversed_pos != prev_pos:
                longest[~reversed_pos], prev_pos = piece, reversed_pos
        return longest

    def split(self, word: str) -> list[str]:
        """Split a non-empty word into pieces. Each out-of-vocabulary character becomes its own piece."""
        longest = self.longest_pieces(word)
        failed = bytearray(len(word) // 8 + 1)
        pieces: list[str] = []
        pos, piece = 0, longest[0]
        while True:
            end = pos + len(piece)
            is_viable = not failed[end >> 3] >> (end & 7) & 1
            if is_viable and (
                not pieces or self.seams[pieces[-1] + piece] == len(pieces[-1])
            ):
                pieces.append(piece)
                if end == len(word):
                    return pieces
                pos, piece = end, longest[end]
            elif len(piece) > 1:
                piece = self.next_shorter[piece]
            else:
                failed[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)

    def _packed_ids(self, word: str) -> bytes:
        ids = array("i")
        for piece in self.split(word):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        unique_words, word_indices, word_offsets = self.cut(texts)
        packed = pa.array(
            [self.packed_ids[word] for word in unique_words], pa.large_binary()
        )
        data, byte_offsets = flatten_bytes(packed.take(word_indices))
        ids = data.view(np.int32)
        offsets = byte_offsets[word_offsets] // ids.itemsize
        return to_list_array(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )


class Decoder:
    """Decodes token ids into texts."""

    def __init__(self, model: PieceModel) -> None:
        special = {CONTROL: b"", UNKNOWN: model.unknown_surface}
        surfaces = [
            special.get(kind, piece.encode())
            for piece, kind in zip(model.pieces, model.types, strict=True)
        ]
        self.continues = np.zeros(len(surfaces), bool)
        for byte, piece_id in model.byte_ids().items():
            surfaces[piece_id], self.continues[piece_id] = (
                bytes([byte]),
                byte >> 6 == 0b10,
            )
        self.surfaces = pa.array(
            [*surfaces, _REPLACEMENT_CHAR.encode()], pa.large_binary()
        )
        self.size = len(surfaces)
        self.unknown_id = model.types.index(UNKNOWN)
        self.is_control = np.array(model.types) == CONTROL
        self.opens_word = np.array(
            [piece.startswith(" ") for piece in model.pieces] + [False]
        )

    def __call__(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids >= self.size), self.unknown_id, ids)
        is_control = self.is_control[ids]
        # A control token terminates a byte sequence, so a UTF-8 continuation byte right after it is invalid.
        ids[1:][is_control[:-1] & self.continues[ids[1:]]] = self.size
        offsets = sizes_to_offsets(~is_control)[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        ids = ids[~is_control]
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))
        has_prefix = self.opens_word[np.append(ids, self.size)[offsets[:-1]]]
        raw_texts = to_binary_array(data, byte_offsets[offsets]).to_pylist()
        return [
            _decode_utf8(text[1:] if prefixed else text)
            for text, prefixed in zip(raw_texts, has_prefix, strict=True)
        ]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub(
            _REPLACEMENT_CHAR, data.decode(errors="surrogateescape")
        )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``: the encoded full text followed by the EOS id. Null or empty text yields only the EOS id."""
    encoder = broadcast_model(docs.sparkSession, Encoder(model))
    return with_batch_columns(
        docs, "token_ids array<int>", lambda texts: [encoder.value(texts)]
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` text column.

    A null list is treated as empty, a null or out-of-range id maps to the unknown piece, and each
    invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = broadcast_model(df.sparkSession, Decoder(model))
    return with_batch_columns(
        df, "decoded string", lambda ids: [decoder.value(ids)], col("token_ids")
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``decode(encode(docs))`` in one Python worker per task. Lossless except that U+2581 becomes a space."""
    codec = broadcast_model(docs.sparkSession, (Encoder(model), Decoder(model)))

    def encode_and_decode(texts: pa.Array) -> list:
        encoder, decoder = codec.value
        ids = encoder(texts)
        return [ids, decoder(ids)]

    return with_batch_columns(
        docs, "token_ids array<int>, decoded string", encode_and_decode
    )
