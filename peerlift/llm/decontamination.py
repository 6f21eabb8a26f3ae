"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Texts are tokenised into words: runs of digits, a-z and non-ASCII characters, with A-Z lowercased.
The automaton holds every sliding window of words from every test question and answer. Each
document is scanned once, and matches are mapped back to code point offsets in its original text.

The corpus is never shuffled. The benchmark's size is measured before it is collected; if it is too large
for one automaton, it is sharded across several, which scan the corpus sequentially with the same result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    translate,
)

from peerlift.llm.batches import with_batch_columns, broadcast_model
from peerlift.llm.columns import whole_text, apply_with_passthrough
from peerlift.llm.words import NORMALISATION_TABLE
from peerlift.sources.scratch import materialize

WINDOW_WORDS = 10
# An automaton uses up to about 70 bytes of memory per byte of window text, in each Python worker.
MAX_WINDOW_BYTES = 4_000_000

_SPANS_TYPE = "array<struct<start:long, end:long, first_word:long, end_word:long>>"
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Span(NamedTuple):
    """A range of matched words, as code point offsets in the original text and word indices. Ends are exclusive."""

    start: int
    end: int
    first_word: int
    end_word: int


def benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs. A non-empty field shorter than a window yields one window."""
    exploded_fields = explode(array(*map(whole_text, fields)))
    texts = benchmark.select(
        col("item_id").cast("string"), exploded_fields.alias("text")
    )
    lowercased = translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return (
        texts.select(
            "item_id",
            regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
        )
        .filter("size(words) > 0")
        .selectExpr(
            "item_id",
            "words",
            f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS first",
        )
        .selectExpr(
            "item_id", f"array_join(slice(words, first, {window_words}), ' ') AS window"
        )
        .distinct()
    )


class WindowScanner:
    """Aho-Corasick matcher over UTF-8 bytes. Windows are padded with spaces so they match only whole words."""

    def __init__(self, windows: Iterable[tuple[str | None, str]]) -> None:
        item_ids_by_window = defaultdict(set)
        for item_id, window in windows:
            item_ids_by_window[window].add(item_id)
        self.automaton = ahocorasick.Automaton()
        for window, item_ids in item_ids_by_window.items():
            pattern = f" {window} ".encode().decode("latin-1")
            self.automaton.add_word(pattern, (window.count(" ") + 1, item_ids - {None}))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[Span], set[str]]:
        """Return the word count, the span of every window match, and the ids of the matched benchmark items."""
        padded = np.frombuffer(
            b" " + text.translate(NORMALISATION_TABLE) + b" ", np.uint8
        )
        in_word = padded != ord(" ")
        normalised = " " + padded[1:][in_word[1:] | in_word[:-1]].tobytes().decode(
            "latin-1"
        )
        is_boundary = in_word[1:] != in_word[:-1]
        n_words = np.count_nonzero(is_boundary) // 2
        matches = list(self.automaton.iter(normalised)) if len(self.automaton) else []
        if not matches:
            return n_words, [], set()

        boundaries = np.flatnonzero(is_boundary)
        separator_offsets = np.cumsum(boundaries[1::2] - boundaries[::2] + 1)
        end_words = (
            np.searchsorted(separator_offsets, [end_index for end_index, _ in matches])
            + 1
        ).tolist()
        continuation_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
        char_offsets = (
            boundaries - np.searchsorted(continuation_bytes, boundaries)
        ).tolist()
        spans, item_ids = [], set()
        for end_word, (_, (size, matched_ids)) in zip(end_words, matches, strict=True):
            spans.append(
                Span(
                    char_offsets[2 * (end_word - size)],
                    char_offsets[2 * end_word - 1],
                    end_word - size,
                    end_word,
                )
            )
            item_ids |= matched_ids
        return n_words, spans, item_ids

    def __call__(
        self, texts: pa.Array, existing_spans: pa.Array, existing_item_ids: pa.Array
    ) -> list[list]:
        """Scan a batch of texts and merge the matches with those from earlier shards."""
        n_words, hit_spans, item_ids = [], [], []
        columns = (texts.cast(pa.large_binary()), existing_spans, existing_item_ids)
        for text, previous_spans, previous_ids in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            word_count, spans, matched_ids = self.scan(text)
            n_words.append(word_count)
            hit_spans.append(
                _merge_spans(spans + [Span(**span) for span in previous_spans])
            )
            item_ids.append(sorted(matched_ids.union(previous_ids)))
        return [n_words, hit_spans, item_ids]


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for span in sorted(spans):
        if not merged or span.first_word > merged[-1].end_word:
            merged.append(span)
        elif span.end_word > merged[-1].end_word:
            merged[-1] = merged[-1]._replace(end=span.end, end_word=span.end_word)
    return merged


def _scan(docs: DataFrame, windows: DataFrame) -> DataFrame:
    scanner = broadcast_model(docs.sparkSession, WindowScanner(windows.collect()))
    schema = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
    inputs = whole_text(), col("hit_spans"), col("item_ids")
    return with_batch_columns(
        docs, schema, lambda *columns: scanner.value(*columns), *inputs
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_window_bytes: int = MAX_WINDOW_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``item_ids`` (sorted as strings), ``n_hit`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and the text columns in ``fields``, such as a question and an answer; no
    window spans two fields. Every word inside a window match counts as a hit. Null texts have no words, an
    empty benchmark matches nothing, and duplicate items count once. Items with a null id still match but
    are omitted from ``item_ids``.
    """
    windows = materialize(benchmark_windows(benchmark, fields, window_words))
    total_bytes = (
        windows.selectExpr(
            "sum(octet_length(concat_ws(' ', window, item_id)))"
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / max_window_bytes)
    scanned = docs.withColumns(
        {
            "hit_spans": array().cast(_SPANS_TYPE),
            "item_ids": array().cast("array<string>"),
        }
    )
    for shard in range(n_shards):
        shard_windows = windows.filter(
            f"pmod(xxhash64(item_id, window), {n_shards}) = {shard}"
        )
        scanned = _scan(materialize(scanned) if shard else scanned, shard_windows)
    n_hit = expr(
        "aggregate(hit_spans, 0L, (words, span) -> words + span.end_word - span.first_word)"
    )
    return scanned.withColumns(
        {"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: object
) -> DataFrame:
    """Return the uncontaminated rows of ``docs`` unchanged. ``options`` are passed to ``find_contamination``."""
    return apply_with_passthrough(
        docs,
        lambda df: find_contamination(df, benchmark, **options).filter(
            "NOT contaminated"
        ),
    )
