"""Detect and redact credentials, using a trigram index to select which rules run on each document.

A rule with required trigrams runs only on the candidate documents returned by the index. A rule
without any, such as a run of hex digits, scans every text. Texts are not shuffled as long as the
materialized candidate list is small enough to broadcast; otherwise a shuffle join is used.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from peerlift.llm.batches import with_batch_columns
from peerlift.llm.columns import unique_column_name, whole_text, apply_with_passthrough
from peerlift.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    find_candidates,
    trigram_query,
)
from peerlift.sources.scratch import materialize_lookup

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost, non-overlapping matches of ``pattern``.

    Capture group ``group`` holds the secret, which must be at least ``min_length`` characters long.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published formats of private keys, web credentials and service tokens.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----(?:[^-]|-(?!----))*+-----END \1-----",
    ),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Rule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", 1),
    Rule("url_password", r"://[^\s:/@]{1,64}:([^\s/@\[]{3,128})@", 1),
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
)

_FINDINGS_TYPE = (
    "array<struct<kind:string, start:long, end:long, value_start:long, value_end:long>>"
)


class Finding(NamedTuple):
    """Code-point spans of a full match and the secret value within it. End offsets are exclusive."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


def _match_rules(text: str, rules: Iterable[Rule]) -> list[Finding]:
    findings = [
        Finding(rule.kind, *match.span(), *match.span(rule.group))
        for rule in rules
        for match in rule.compiled().finditer(text)
        if len(match[rule.group] or "") >= rule.min_length
    ]
    return sorted(findings, key=lambda finding: finding.start)


def _redact(text: str, findings: list[Finding]) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.value_end) for finding in findings
    ):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return PLACEHOLDER.join([*segments, text[cursor:]])


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``, sorted by start offset and then rule order, and ``redacted`` (null if none are found).

    ``index`` is a precomputed ``build_index(docs)``, reusable with any rules. If omitted, all documents are
    indexed on the trigrams these rules need. Rows with a null ``doc_id`` are checked against every rule, and
    rows with duplicate ids are each checked on their own text.
    """
    queries = {
        rule_id: trigram_query(rule.compiled()) for rule_id, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    unindexed_ids = [rule_id for rule_id in queries if rule_id not in indexed_queries]
    if index is None:
        index = build_index(
            docs,
            only=set().union(*(query.trigrams() for query in indexed_queries.values())),
        )

    def scan_batch(texts: pa.Array, candidate_rules: pa.Array) -> list[list]:
        secrets, redacted = [], []
        for text, rule_ids in zip(
            texts.to_pylist(), candidate_rules.to_pylist(), strict=True
        ):
            findings = _match_rules(
                text,
                (
                    rules[rule_id]
                    for rule_id in sorted(unindexed_ids + (rule_ids or []))
                ),
            )
            secrets.append(findings)
            redacted.append(_redact(text, findings) if findings else None)
        return [secrets, redacted]

    id_col = unique_column_name(docs, "candidate_id")
    rules_col = unique_column_name(docs, "candidate_rules")
    candidates = materialize_lookup(
        find_candidates(index, indexed_queries).toDF(id_col, rules_col)
    )
    joined = docs.join(candidates, col("doc_id") == col(id_col), "left")
    candidate_rules = when(
        col("doc_id").isNull(), lit(list(indexed_queries))
    ).otherwise(col(rules_col))
    return with_batch_columns(
        joined,
        f"secrets {_FINDINGS_TYPE}, redacted string",
        scan_batch,
        whole_text(),
        candidate_rules,
    ).drop(id_col, rules_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, length_column: str | None = None
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``PLACEHOLDER``, keeping all rows of ``docs``.

    If ``docs`` has ``length_column``, it is set to the new length of each redacted text. Other columns are unchanged.
    """

    def redact(df: DataFrame) -> DataFrame:
        updates = {"text": coalesce("redacted", "text")}
        if length_column in docs.columns:
            length_alias = df.columns[docs.columns.index(length_column)]
            updates[length_alias] = coalesce(length("redacted"), length_alias)
        return find_secrets(df, rules).withColumns(updates)

    return apply_with_passthrough(docs, redact)
