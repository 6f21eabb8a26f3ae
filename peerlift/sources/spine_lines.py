"""Strict loading of raw spine extracts, one record per line. Malformed lines are quarantined."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from peerlift.columns import MONTH, SERIES_KEYS
from peerlift.functions.frames import aggregate, derive_columns, collect_aggregates
from peerlift.sources.csv_files import LoadResult
from peerlift.sources.csv_syntax import Layout, without_line_end
from peerlift.sources.files import require_paths
from peerlift.sources.lines import numbered, scan_lines
from peerlift.sources.schemas import SALES_SPINE
from peerlift.sources.scratch import materialize, scratch_scope, store_all

log = logging.getLogger(__name__)

_LAYOUT = Layout(
    len(SALES_SPINE),
    dict(enumerate(SALES_SPINE)),
    keys=[*SERIES_KEYS, MONTH],
    keeps_empty_text=False,
)


def stream_lines(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream the raw lines of each landing file, skipping its header and blank lines.

    Unlike the text source, the CSV source can skip each file's header. With quoting disabled and a
    delimiter that does not occur in the data, it returns whole lines.
    """
    reader = reader.options(header=True, sep="\x1f", quote="", recursiveFileLookup=True)
    lines_df = reader.csv(
        folder, schema="whole string, split string", columnNameOfCorruptRecord="split"
    )
    return lines_df.selectExpr(
        "_metadata.file_path", "coalesce(split, whole) AS line_text"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the twelve typed spine columns, plus ``problem`` and ``bad_column`` for malformed lines."""
    return _LAYOUT.parse(lines_df, "line_text")


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("problem IS NULL").selectExpr(*SALES_SPINE.names)


def filter_malformed(parsed_df: DataFrame) -> DataFrame:
    return (
        parsed_df.filter("problem IS NOT NULL")
        .drop(*SALES_SPINE.names)
        .withColumnRenamed("problem", "reason")
    )


@scratch_scope()
def load_spine_extract(
    spark: SparkSession, extract_dir: str, output_dir: str
) -> LoadResult:
    """Load a folder of extract files into three tables in ``output_dir``, overwriting the previous load.

    ``sales_spine.parquet`` holds the well-formed records. ``quarantine.parquet`` holds the raw malformed lines
    with their file, line number and rejection reason. ``rejects.parquet`` counts them by file and reason.
    """
    require_paths(spark, extract_dir)
    parsed_df = parse_lines(
        derive_columns(
            scan_lines(spark, extract_dir), line_text=without_line_end("line_text")
        )
    )
    lines_df = numbered(
        materialize(
            derive_columns(parsed_df, line_text="IF(problem IS NULL, NULL, line_text)")
        )
    )
    data_lines_df = lines_df.filter(
        r"line_no > 1 AND (problem IS NULL OR line_text RLIKE '\\S')"
    )

    strip_bom_expr = "trim(LEADING '\ufeff' FROM line_text)"
    headers_df = lines_df.filter("line_no = 1 AND problem IS NOT NULL").selectExpr(
        "file_path", f"{strip_bom_expr} AS header"
    )
    quarantine_df = (
        filter_malformed(data_lines_df)
        .join(headers_df, "file_path", "left")
        .selectExpr(
            "file_path",
            "line_no",
            f"IF({strip_bom_expr} = header, 'repeated header', reason) AS reason",
            f"IF({strip_bom_expr} = header, NULL, bad_column) AS bad_column",
            "line_text",
        )
    )
    reject_counts_df = aggregate(
        quarantine_df, ["file_path", "reason"], rejected_lines="count(*)"
    )
    tables = {
        "sales_spine.parquet": filter_well_formed(data_lines_df),
        "quarantine.parquet": quarantine_df,
        "rejects.parquet": reject_counts_df,
    }
    valid_df, quarantine_df, _ = store_all(output_dir, **tables).values()
    counts = collect_aggregates(
        data_lines_df, loaded="count_if(problem IS NULL)", rejected="count(problem)"
    )
    log.info(
        "Loaded %d rows from %s and rejected %d lines",
        counts.loaded,
        extract_dir,
        counts.rejected,
    )
    return LoadResult(valid_df, quarantine_df, counts.loaded, counts.rejected)
