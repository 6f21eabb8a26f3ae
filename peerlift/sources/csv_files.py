"""Lossless CSV I/O that preserves quotes, line breaks, surrounding whitespace, and null versus empty string.

Files are scanned once, line by line, so any file can be split across tasks. A line that is well-formed on its
own is always treated as a record, so an unclosed quote only invalidates its own line. All other lines are
fragments. Consecutive fragments, from a line that opens a quote to the next that closes one, are concatenated
and accepted as a multiline record if well-formed. The remaining fragments are quarantined.
"""

from __future__ import annotations

import csv
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from peerlift.functions.frames import (
    aggregate,
    derive_columns,
    collect_aggregates,
    union_all,
)
from peerlift.functions.literals import literal
from peerlift.operators.windows import choose_window_strategy_by_size
from peerlift.session import NARROW
from peerlift.sources.csv_syntax import Layout, without_line_end
from peerlift.sources.files import require_paths
from peerlift.sources.lines import first_line, numbered, scan_lines
from peerlift.sources.scratch import materialize, materialize_compact

log = logging.getLogger(__name__)

# A record must fit in one task, so fragments whose total size exceeds this are quarantined instead of concatenated.
MAX_RECORD_BYTES = 64 << 20

MAX_PLAIN_ROWS_KEY = "spark.peerlift.maxPlainCsvRows"
_DEFAULT_MAX_PLAIN_ROWS = "2000000"

# Gzip files are not splittable, so limit the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 500_000,
}
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HAS_ODD_QUOTES = (
    """(octet_length(fragment) - octet_length(replace(fragment, '"'))) % 2 = 1"""
)
_IS_NOT_BLANK = r"fragment RLIKE '\\S'"


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: well-formed ``rows``, quarantined non-blank lines, and the count of each."""

    rows: DataFrame
    quarantine: DataFrame
    loaded: int
    rejected: int


def union_quarantined_lines(results: Mapping[str, LoadResult]) -> DataFrame:
    """Union the quarantined lines of several loads, with each load's name in a ``source`` column."""
    return union_all(
        result.quarantine.selectExpr(f"'{name}' AS source", "*")
        for name, result in results.items()
    )


def write_csv(df: DataFrame, folder: str, name: str, **options: object) -> None:
    """Overwrite the CSV table ``name`` in ``folder`` with ``df``. Every file includes the header."""
    df.write.mode("overwrite").options(header=True, **_DIALECT, **options).csv(
        f"{folder}/{name}"
    )


def should_compress(materialized_df: DataFrame) -> bool:
    """Return whether a table exceeds the row limit for uncompressed CSV, which is many times larger than Parquet."""
    return materialized_df.count() > int(
        materialized_df.sparkSession.conf.get(
            MAX_PLAIN_ROWS_KEY, _DEFAULT_MAX_PLAIN_ROWS
        )
    )


def export_csv(materialized_df: DataFrame, folder: str, name: str) -> None:
    """Export a materialized table with ``write_csv``, using gzip if it is large."""
    write_csv(
        materialized_df,
        folder,
        name,
        **(_GZIP_OPTIONS if should_compress(materialized_df) else {}),
    )


@dataclass(frozen=True)
class CsvSource:
    """A CSV file, or a folder of files with the same ``headers``."""

    path: str
    lines: DataFrame
    headers: list[str]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> CsvSource:
        """Open the source, reading only its raw header."""
        require_paths(spark, path)
        header_line = first_line(spark, path)
        if header_line is None:
            raise ValueError(f"{path} has no header")
        return cls(path, scan_lines(spark, path), next(csv.reader([header_line])))

    def load(
        self,
        schema: StructType,
        header_to_column: Callable[[str], str],
        keys: Sequence[str] = (),
        strict: bool = True,
    ) -> LoadResult:
        """Load the records, selecting the ``schema`` columns that are present in the source.

        ``header_to_column`` maps headers to column names, so column order does not matter and extra columns are
        ignored. See ``Layout`` for ``keys`` and ``strict``.
        """
        index_by_name = {
            header_to_column(header): index for index, header in enumerate(self.headers)
        }
        fields_by_index = {
            index_by_name[field.name]: field
            for field in schema
            if field.name in index_by_name
        }
        return self._load(Layout(len(self.headers), fields_by_index, keys, strict))

    def load_as_text(self) -> LoadResult:
        """Load all columns as strings, using the source's headers as column names."""
        column_count = len(self.headers)
        result = self._load(
            Layout(
                column_count,
                {
                    i: StructField(f"field_{i}", StringType())
                    for i in range(column_count)
                },
            )
        )
        return replace(result, rows=result.rows.toDF(*self.headers))

    def _load(self, layout: Layout) -> LoadResult:
        header_regex = ",".join(
            '"?' + re.escape(name).replace('"', '""?') + '"?' for name in self.headers
        )
        lines_df = derive_columns(
            self.lines,
            record=without_line_end("line_text"),
            is_header=f"record RLIKE {literal(f'^\ufeff?{header_regex}$')}",
        )
        lines_df = materialize_compact(
            layout.read(lines_df, "record").selectExpr(
                *self.lines.drop("line_text").columns,
                *layout.names,
                "is_header",
                "IF(is_sound AND NOT is_header, NULL, line_text) AS fragment",
            ),
            NARROW,
        )
        file_stats_df = aggregate(
            lines_df,
            ["file_path"],
            whole="count_if(fragment IS NULL)",
            fragments="count(fragment)",
            filled=f"count_if({_IS_NOT_BLANK}) - 1",
            hinges=f"count_if({_HAS_ODD_QUOTES})",
            has_header="min_by(is_header, serial) FILTER (WHERE split_start = 0)",
        )
        sum_aggs = {
            name: f"sum({name})" for name in ("whole", "fragments", "filled", "hinges")
        }
        stats = collect_aggregates(
            file_stats_df,
            sum_aggs,
            stray="min(file_path) FILTER (WHERE NOT has_header)",
        )
        if stats.stray:
            raise ValueError(
                f"In {stats.stray} the header does not conform to the other files'"
            )

        valid_df = lines_df.filter("fragment IS NULL").selectExpr(*layout.names)
        loaded = stats.whole
        rejected = stats.filled
        fragments_df = numbered(lines_df).filter("fragment IS NOT NULL AND line_no > 1")
        if stats.hinges > 1:
            multiline_df = _assemble_multiline_records(
                fragments_df, layout, stats.fragments
            )
            consumed_df = multiline_df.selectExpr(
                "file_path", "explode(sequence(first_line, last_line)) AS line_no"
            )
            multiline_stats = collect_aggregates(
                multiline_df, records="count(*)", lines="coalesce(sum(filled_lines), 0)"
            )
            valid_df = valid_df.union(multiline_df.selectExpr(*layout.names))
            fragments_df = fragments_df.join(consumed_df, consumed_df.columns, "anti")
            loaded = loaded + multiline_stats.records
            rejected = rejected - multiline_stats.lines

        log_level = logging.WARNING if rejected else logging.INFO
        log.log(
            log_level,
            "Loaded %d records from %s and rejected %d lines",
            loaded,
            self.path,
            rejected,
        )
        return LoadResult(
            valid_df,
            _add_error_reasons(
                fragments_df.filter(_IS_NOT_BLANK if rejected else "false"), layout
            ),
            loaded,
            rejected,
        )


def _add_error_reasons(fragments_df: DataFrame, layout: Layout) -> DataFrame:
    """Build the quarantine table, with the rejection reason and invalid column for each line."""
    lines_df = fragments_df.selectExpr(
        "file_path",
        "line_no",
        "is_header",
        f"{without_line_end('fragment')} AS line_text",
    )
    return layout.parse(lines_df, "line_text").selectExpr(
        "file_path",
        "line_no",
        "IF(is_header, 'repeated header', problem) AS reason",
        "IF(is_header, NULL, bad_column) AS bad_column",
        "line_text",
    )


def _assemble_multiline_records(
    fragments_df: DataFrame, layout: Layout, fragment_count: int
) -> DataFrame:
    """Assemble fragments into multiline records, each with its ``first_line`` and ``last_line``.

    A line with an odd number of quotes is a boundary (the ``hinge`` column): it starts one candidate record
    (``attempt``) and ends the previous one. If both are valid, the later one takes precedence, so that a stray
    quote does not consume the start of the next record.
    """
    windows = choose_window_strategy_by_size(
        fragments_df.sparkSession, fragment_count, spread_by="line_no"
    )
    candidate_keys = ["file_path", "attempt"]
    lines_df = fragments_df.selectExpr(
        "file_path", "line_no", "fragment", f"int({_HAS_ODD_QUOTES}) AS hinge"
    )
    lines_df = windows.running_sum(
        lines_df, "hinges", ["file_path"], ["line_no"], "hinge"
    )
    candidate_aggs = {
        "ends": "sum(hinge)",
        "lines": "count(*)",
        "first_line": "min(line_no)",
        "last_line": "max(line_no)",
        "bytes": "sum(octet_length(fragment) + 1)",
    }
    lines_df = windows.totals(
        derive_columns(lines_df, attempt="explode(sequence(hinges - hinge, hinges))"),
        candidate_keys,
        candidate_aggs,
    )
    candidates_df = aggregate(
        lines_df.filter(
            f"ends = 2 AND lines = last_line - first_line + 1 AND bytes <= {MAX_RECORD_BYTES}"
        ),
        [*candidate_keys, "first_line", "last_line"],
        filled_lines=f"count_if({_IS_NOT_BLANK})",
        record=without_line_end(
            r"array_join(sort_array(collect_list(struct(line_no, fragment))).fragment, '\n')"
        ),
    )
    records_df = materialize(
        layout.read(candidates_df, "record").drop("record")
    ).filter("is_sound")
    start_lines_df = records_df.selectExpr("file_path", "first_line AS last_line")
    return materialize(records_df.join(start_lines_df, start_lines_df.columns, "anti"))
