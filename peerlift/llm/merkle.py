"""Document fingerprints as Merkle trees over paragraphs and sections, using only built-in SQL functions.

A paragraph is a line of the text. A section ends at an empty line, or after a paragraph whose hash falls in
the lowest eighth of the hash range. Boundaries are content-defined, so an edit leaves other sections unchanged.
The root hashes the sections, and each section hashes its paragraphs. Two texts are therefore equal exactly
when their root hashes match, and edits are located by traversing only the subtrees that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    length,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
)

from peerlift.llm.columns import columns_except, bind_once, whole_text

_HASH_DIGITS = 64
_SECTION_BOUNDARY_THRESHOLD = "2"


def _node_hash(level: str, content: Column) -> Column:
    return sha2(concat(lit(f"{level}:"), content), 256).alias("hash")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _paragraph_node(line: Column) -> Column:
    return struct(
        _node_hash("paragraph", line), (length(line) + 1).cast("long").alias("width")
    )


def _section_node(paragraphs: Column) -> Column:
    digest = _node_hash("section", array_join(paragraphs["hash"], ""))
    return struct(
        digest,
        _array_sum(paragraphs["width"]).alias("width"),
        paragraphs.alias("children"),
    )


def _split_sections(paragraphs: Column) -> Column:
    last_index = size(paragraphs) - 1

    def is_section_end(i: Column) -> Column:
        return (
            (i == last_index)
            | (paragraphs[i]["width"] == 1)
            | (paragraphs[i]["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_sections(ends: Column) -> Column:
        index_ranges = transform(
            ends, lambda end, i: sequence(coalesce(get(ends, i - 1) + 1, lit(0)), end)
        )
        return transform(
            index_ranges,
            lambda indices: bind_once(
                transform(indices, lambda i: paragraphs[i]), _section_node
            ),
        )

    return bind_once(
        F.filter(sequence(lit(0), last_index), is_section_end), build_sections
    )


def _root_node(sections: Column) -> Column:
    digest = _node_hash("document", array_join(sections["hash"], ""))
    return struct(
        digest, _array_sum(sections["width"]).alias("width"), sections.alias("children")
    )


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a non-null text. Nodes have a ``hash``, a ``width`` and, except leaves, ``children``.

    The width is the number of code points under the node, plus one for each line ending.
    """
    return bind_once(
        bind_once(transform(split(text, "\n"), _paragraph_node), _split_sections),
        _root_node,
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the width-weighted Dice coefficient of the two trees' paragraphs, from 0 to 1.

    Paragraph order and duplicates are ignored, so compare root hashes to test whether texts are equal.
    """

    def encode_leaves(root: Column) -> Column:
        paragraphs = flatten(root["children"]["children"])
        leaf_keys = transform(
            paragraphs, lambda leaf: concat(leaf["hash"], leaf["width"].cast("string"))
        )
        return array_distinct(leaf_keys)

    def sum_widths(leaf_keys: Column) -> Column:
        return _array_sum(
            transform(
                leaf_keys, lambda key: substr(key, lit(_HASH_DIGITS + 1)).cast("long")
            )
        )

    def dice_coefficient(pair: Column) -> Column:
        return (
            2
            * sum_widths(array_intersect(pair[0], pair[1]))
            / sum_widths(flatten(pair))
        )

    return bind_once(transform(array(left, right), encode_leaves), dice_coefficient)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``tree`` and its root hash, ``fingerprint``. Null text is treated as empty."""

    def with_root_hash(tree: Column) -> Column:
        return struct(tree.alias("tree"), tree["hash"].alias("fingerprint"))

    fingerprint_struct = bind_once(merkle_tree(whole_text()), with_root_hash)
    return docs.select(
        *columns_except(docs, ["tree", "fingerprint"]),
        inline(array(fingerprint_struct)),
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two fingerprinted versions of a corpus, returning ``doc_id``, ``change``, ``start`` and ``end``.

    A ``removed`` row is a paragraph of the old text and an ``added`` row is a paragraph of the new text.
    Offsets are in code points, with the end exclusive. If a document exists in only one version, all its
    paragraphs are listed. A document whose paragraphs were only reordered has one ``reordered`` row.
    Null ids are skipped and input rows are deduplicated.
    """
    old, new = _unmatched_nodes(_distinct_roots(before), _distinct_roots(after))
    changed_roots = new
    for _ in ("sections", "paragraphs"):
        old, new = _unmatched_nodes(_explode_children(old), _explode_children(new))

    def to_spans(nodes: DataFrame, change_type: str) -> DataFrame:
        return nodes.selectExpr(
            "doc_id", f"'{change_type}' AS change", "start", "start + width - 1 AS end"
        )

    edits = to_spans(old, "removed").union(to_spans(new, "added"))
    return edits.union(
        to_spans(changed_roots, "reordered").join(edits, "doc_id", "left_anti")
    )


def _distinct_roots(docs: DataFrame) -> DataFrame:
    roots = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "0L AS start", "tree.*"
    )
    return roots.dropDuplicates(["doc_id", "hash"])


def _explode_children(nodes: DataFrame) -> DataFrame:
    cumulative_width = F.sum("child.width").over(
        Window.partitionBy("doc_id", "start").orderBy("place")
    )
    exploded = nodes.selectExpr(
        "doc_id", "start", "posexplode(children) AS (place, child)"
    )
    return exploded.select(
        "doc_id",
        (col("start") + cumulative_width - col("child.width")).alias("start"),
        "child.*",
    )


def _unmatched_nodes(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Anti-join each side against the other. The nth occurrence of a node matches only an nth occurrence."""
    occurrence = row_number().over(
        Window.partitionBy("doc_id", "hash").orderBy("start")
    )
    old = old.withColumn("repeat", occurrence)
    new = new.withColumn("repeat", occurrence)
    join_keys = ["doc_id", "hash", "repeat"]
    return old.join(new, join_keys, "left_anti"), new.join(old, join_keys, "left_anti")
