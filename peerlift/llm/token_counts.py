"""Compute token counts for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi pass keeps only the best score
and its token count at each position, so no lattice or backtracking is needed. Ties are broken as in
SentencePiece: among equal-scoring paths to a position, the one with the longest last piece is chosen. An
out-of-vocabulary character scores 10 below the lowest piece score and counts as one token per UTF-8 byte.

Text is split at boundaries that no piece spans, and each segment's count is cached. No shuffle is required.
"""

from __future__ import annotations

import math
from heapq import merge
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from peerlift.llm.batches import with_batch_columns, segment_sums, broadcast_model
from peerlift.llm.piece_model import PreTokenizer, PieceModel, WordCache

_UNKNOWN_PENALTY = 10.0


class ViterbiCounter:
    """Counts the tokens in each text's best segmentation, treating the model's scores as log probabilities."""

    def __init__(self, model: PieceModel) -> None:
        scores = {
            piece: model.scores[piece_id]
            for piece, piece_id in model.normal_ids().items()
        }
        self.characters = frozenset(piece for piece in scores if len(piece) == 1)
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.cut, self.counts = PreTokenizer(model), WordCache(self.count)

    def count(self, word: str) -> int:
        """Return the token count of the best segmentation of ``word``.

        Matches are ordered by end position, longest first, so requiring a strictly better score breaks ties by length.
        """
        matches = self.automaton.iter(word)
        if not self.characters.issuperset(word):
            byte_fallbacks = (
                (i, (1, self.unknown_score, len(character.encode())))
                for i, character in enumerate(word)
                if character not in self.characters
            )
            matches = merge(matches, byte_fallbacks, key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * (len(word) + 1)
        for last_index, (length, score, n_tokens) in matches:
            end = last_index + 1
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                best_scores[end], token_counts[end] = (
                    path_score,
                    token_counts[end - length] + n_tokens,
                )
        return token_counts[-1]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        distinct_words, positions, offsets = self.cut(texts)
        return segment_sums(
            np.array([self.counts[word] for word in distinct_words], np.int64)[
                positions
            ],
            offsets,
        )


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens`` for the full text, excluding BOS and EOS tokens. Null or empty texts have 0 tokens."""
    counter = broadcast_model(docs.sparkSession, ViterbiCounter(model))
    return with_batch_columns(
        docs, "n_tokens long", lambda texts: [counter.value(texts)]
    )
