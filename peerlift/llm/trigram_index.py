"""An inverted index of byte trigrams, and translation of regular expressions into Boolean trigram queries.

The index maps each trigram to the documents that contain it, after ASCII lowercasing. A query is a
necessary condition for a regex match, so it serves as a prefilter: the regex only needs to run on
the documents that satisfy the query.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from peerlift.llm.batches import to_list_array, segment_ids, slices
from peerlift.llm.columns import whole_text
from peerlift.llm.words import byte_trigrams, run_starts, sorted_unique

# Maximum number of exact strings to enumerate for a subexpression. Larger character ranges are treated as wildcards.
_MAX_EXACT_STRINGS = 12
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class TrigramQuery:
    """An ``AND`` or ``OR`` of trigrams and nested queries."""

    operator: str
    terms: tuple[TrigramQuery | int, ...]

    def trigrams(self) -> set[int]:
        return set().union(
            *(
                term.trigrams() if isinstance(term, TrigramQuery) else {term}
                for term in self.terms
            )
        )

    def sql(self, predicates: Mapping[int, str]) -> str:
        """Render the query as a SQL predicate, given a membership predicate for each trigram."""
        terms = (
            term.sql(predicates) if isinstance(term, TrigramQuery) else predicates[term]
            for term in self.terms
        )
        return "(" + (f" {self.operator} ".join(terms) or "true") + ")"


MATCH_ALL = TrigramQuery("AND", ())


def _all_of(terms: Iterable[TrigramQuery | int]) -> TrigramQuery:
    return TrigramQuery(
        "AND", tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    distinct = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in distinct else TrigramQuery("OR", distinct)


def _required_trigrams(known: set[bytes] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3]) for i in range(len(text) - 2))
        for text in sorted(known)
    )


def trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build the query that every matching text must satisfy, or ``MATCH_ALL`` if no trigram is required."""
    if not pattern.flags & re.ASCII:
        raise ValueError(
            "The index folds only A-Z, so compile the pattern with re.ASCII"
        )
    return _required_trigrams(
        _analyse_sequence(_parser.parse(pattern.pattern, pattern.flags))
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[bytes] | TrigramQuery:
    """Return the exact strings a node sequence matches, or a trigram query if there are too many."""
    clauses: list[TrigramQuery] = []
    exact = {b""}
    for result in (_analyse_node(*node) for node in nodes):
        if isinstance(result, TrigramQuery):
            clauses, exact = [*clauses, _required_trigrams(exact), result], {b""}
        elif len(exact) * len(result) > _MAX_EXACT_STRINGS:
            clauses, exact = [*clauses, _required_trigrams(exact)], result
        else:
            exact = {prefix + suffix for prefix in exact for suffix in result}
    return _all_of([*clauses, _required_trigrams(exact)]) if clauses else exact


def _analyse_alternation(
    branches: list[set[bytes] | TrigramQuery],
) -> set[bytes] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(exact := set().union(*branches)) <= _MAX_EXACT_STRINGS
    ):
        return exact
    return _any_of(map(_required_trigrams, branches))


def _analyse_node(opcode: object, value: object) -> set[bytes] | TrigramQuery:
    if opcode is syntax.LITERAL:
        return {chr(value).encode().lower()}
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
        return {
            chr(code_point).encode().lower()
            for code_point in range(value[0], value[1] + 1)
        }
    if opcode is syntax.IN:
        return _analyse_alternation([_analyse_node(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyse_alternation([_analyse_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        _, added_flags, _, body = value
        return MATCH_ALL if added_flags & re.UNICODE else _analyse_sequence(body)
    if opcode in _REPEAT_OPCODES:
        min_count, max_count, body = value
        if max_count == 1:
            return (
                _analyse_sequence(body)
                if min_count
                else _analyse_alternation([{b""}, _analyse_sequence(body)])
            )
        return _required_trigrams(_analyse_sequence(list(body) * min(min_count, 3)))
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    return MATCH_ALL


def build_index(docs: DataFrame, only: Collection[int] | None = None) -> DataFrame:
    """Build posting lists (``trigram``, ``doc_ids``) for all trigrams, or those in ``only``. Null ids are skipped.

    Each batch slice emits its own posting lists. This avoids a shuffle, and spreads a very common trigram
    over many short rows instead of one long one.
    """
    allowed = None if only is None else np.array(sorted(only), np.uint32)

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        ):
            codes, offsets = byte_trigrams(pc.ascii_lower(chunk["text"]))
            if allowed is None:
                rows = segment_ids(offsets)
            else:
                positions = np.flatnonzero(np.isin(codes, allowed, kind="table"))
                codes = codes[positions]
                rows = np.searchsorted(offsets, positions, side="right") - 1
            trigrams, rows = np.divmod(
                sorted_unique(codes.astype(np.int64) * len(chunk) + rows),
                max(len(chunk), 1),
            )
            starts = run_starts(trigrams)
            doc_ids = to_list_array(
                chunk["doc_id"].take(rows), np.append(starts, len(rows))
            )
            yield pa.record_batch(
                {"trigram": trigrams[starts].astype(np.int32), "doc_ids": doc_ids}
            )

    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), whole_text().alias("text")
    )
    return texts.mapInArrow(build_postings, "trigram int, doc_ids array<long>")


def find_candidates(index: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with the matching query ids in a ``queries`` column.

    Posting lists are intersected in a single aggregation: they are combined map-side into one bitmask per
    document, and each query is evaluated against that mask. No query may be ``MATCH_ALL``.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    bit_index = (
        array_position(lit(np.array(trigrams, np.int32)), col("trigram")).cast("int")
        - 1
    )
    postings = index.filter(col("trigram").isin(trigrams)).select(
        bit_index.alias("place"), "doc_ids"
    )
    masks = [
        expr(
            f"bit_or(if(place div 64 = {word}, shiftleft(1L, place % 64), 0L)) AS mask_{word}"
        )
        for word in range(len(trigrams) // 64 + 1)
    ]
    predicates = {
        trigram: f"getbit(mask_{i // 64}, {i % 64}) = 1"
        for i, trigram in enumerate(trigrams)
    }
    matches_sql = ", ".join(
        f"if({query.sql(predicates)}, {query_id}, NULL)"
        for query_id, query in queries.items()
    )
    return (
        postings.selectExpr("place", "explode(doc_ids) AS doc_id")
        .groupBy("doc_id")
        .agg(*masks)
        .selectExpr(
            "doc_id",
            f"CAST(array_compact(array({matches_sql})) AS array<int>) AS queries",
        )
        .filter("size(queries) > 0")
    )
