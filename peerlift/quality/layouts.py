"""Schema comparison and column completeness profiling for exported reports and source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from peerlift.functions.frames import aggregate, union_all
from peerlift.functions.literals import literal, literals
from peerlift.session import side_jobs
from peerlift.sources.csv_files import CsvSource, LoadResult


@dataclass(frozen=True)
class ColumnMatch:
    """Comparison of two reports' headers, ignoring leading and trailing spaces."""

    ours: list[str]
    theirs: list[str]

    @classmethod
    def of(cls, ours: CsvSource, theirs: CsvSource) -> ColumnMatch:
        return cls(
            *(
                [header.strip(" ") for header in source.headers]
                for source in (ours, theirs)
            )
        )

    @property
    def only_ours(self) -> list[str]:
        return sorted(set(self.ours) - set(self.theirs))

    @property
    def only_theirs(self) -> list[str]:
        return sorted(set(self.theirs) - set(self.ours))

    @property
    def same(self) -> bool:
        return set(self.ours) == set(self.theirs)

    def __str__(self) -> str:
        unmatched_columns = {
            "only in the report": self.only_ours,
            "only in the other": self.only_theirs,
        }
        differences = [
            f"{label}: {', '.join(names)}"
            for label, names in unmatched_columns.items()
            if names
        ]
        return "; ".join(
            [f"{len(self.ours)} columns against {len(self.theirs)}", *differences]
        )


def compare_shape(
    spark: SparkSession, report_path: str, production_path: str
) -> DataFrame:
    """Return one row per header in either CSV export, with the files containing it and its non-empty count in each.

    Every row also includes both files' row and column counts, and whether their sets of headers match.
    """
    sources = {
        "current": CsvSource.open(spark, report_path),
        "production": CsvSource.open(spark, production_path),
    }
    column_match = ColumnMatch.of(*sources.values())
    headers = dict(zip(sources, (column_match.ours, column_match.theirs), strict=True))
    with side_jobs(spark) as submit:
        futures = {run: submit(source.load_as_text) for run, source in sources.items()}

    def count_non_empty(run: str) -> DataFrame:
        fields = [f"field_{index}" for index in range(len(headers[run]))]
        count_exprs = ", ".join(f"count_if({field} <> '')" for field in fields)
        totals = aggregate(
            futures[run].result().rows.toDF(*fields), [], counts=f"array({count_exprs})"
        )
        header_counts_expr = f"arrays_zip(array({literals(headers[run])}), counts)"
        return totals.selectExpr(
            f"inline({header_counts_expr}) AS (header, {run}_filled)"
        )

    non_empty_aggs = {f"{run}_filled": f"max({run}_filled)" for run in sources}
    header_counts = aggregate(
        union_all(map(count_non_empty, sources)), ["header"], non_empty_aggs
    )
    return header_counts.selectExpr(
        "header",
        """CASE WHEN production_filled IS NULL THEN 'current'
                WHEN current_filled IS NULL THEN 'production' ELSE 'both' END AS found_in""",
        *(f"{run}_filled" for run in sources),
        *(f"{futures[run].result().loaded}L AS {run}_rows" for run in sources),
        *(f"{len(headers[run])} AS {run}_columns" for run in sources),
        f"{literal(column_match.same)} AS same_columns",
    )


def profile_columns(loads: Mapping[str, LoadResult]) -> DataFrame:
    """Return the missing (null or empty) count, distinct count and maximum string length per table and column."""

    def profile_table(table_name: str, load: LoadResult) -> DataFrame:
        column_names = load.rows.columns
        is_string = [dtype == "string" for _, dtype in load.rows.dtypes]
        string_exprs = ", ".join(f"nullif(string({name}), '')" for name in column_names)
        unpivoted = load.rows.selectExpr(
            f"posexplode(array({string_exprs})) AS (place, value)"
        )
        zero_counts = load.rows.sparkSession.range(len(column_names)).selectExpr(
            "int(id) AS place", "0L AS n"
        )
        column_stats = aggregate(
            union_all(
                [aggregate(unpivoted, ["place", "value"], n="count(*)"), zero_counts]
            ),
            ["place"],
            missing_values="sum(IF(value IS NULL, n, 0))",
            distinct_values="count(value)",
            longest="max(length(value))",
        )
        return column_stats.selectExpr(
            f"'{table_name}' AS table_name",
            f"array({literals(column_names)})[place] AS column_name",
            f"{load.loaded}L AS loaded_rows",
            f"{load.rejected}L AS rejected_lines",
            "missing_values",
            "distinct_values",
            f"IF(array({literals(is_string)})[place], longest, NULL) AS max_length",
        )

    return union_all(
        profile_table(table_name, load) for table_name, load in loads.items()
    )
