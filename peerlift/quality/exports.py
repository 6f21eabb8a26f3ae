"""Load two exported reports for comparison."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import SparkSession

from peerlift.quality.layouts import ColumnMatch
from peerlift.session import side_jobs
from peerlift.sources.csv_files import CsvSource, LoadResult
from peerlift.sources.reports import load_export

log = logging.getLogger(__name__)


def read_report_pair(
    spark: SparkSession, paths: Mapping[str, str], columns: Collection[str]
) -> tuple[dict[str, LoadResult], ColumnMatch]:
    """Load only ``columns`` from both reports; return the results keyed by run and a comparison of all headers."""
    sources = {run: CsvSource.open(spark, path) for run, path in paths.items()}
    column_match = ColumnMatch.of(*sources.values())
    log.log(
        logging.INFO if column_match.same else logging.WARNING,
        "The report has %s",
        column_match,
    )
    with side_jobs(spark) as submit:
        futures = {
            run: submit(load_export, source, columns) for run, source in sources.items()
        }
    return {run: future.result() for run, future in futures.items()}, column_match
