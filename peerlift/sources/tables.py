"""Access to the input tables by name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from peerlift.session import NARROW
from peerlift.sources import schemas
from peerlift.sources.splits import read_in_splits


@dataclass(frozen=True)
class Sources:
    """Lazily loaded input tables. Use ``Sources(spark.table)`` to read from a catalog."""

    table: Callable[[str], DataFrame]

    @classmethod
    def parquet(cls, spark: SparkSession, folder: str) -> Sources:
        """Read tables from ``<folder>/<name>.parquet``, each either a file or a folder of files."""

        @cache
        def read_table(name: str) -> DataFrame:
            path = f"{folder}/{name}.parquet"
            schema = schemas.TABLES[name]
            if name == "sales_spine":
                return read_in_splits(spark, path, schema, NARROW)
            return spark.read.schema(schema).parquet(path)

        return cls(read_table)

    def with_spine(self, spine_df: DataFrame) -> Sources:
        """Return these sources with the sales spine replaced, for example by a revised or earlier version."""
        return Sources(
            lambda name: spine_df if name == "sales_spine" else self.table(name)
        )

    @property
    def spine(self) -> DataFrame:
        """Sales per clinic, item and month."""
        return self.table("sales_spine")

    @property
    def activity(self) -> DataFrame:
        """Field actions per clinic, month and channel."""
        return self.table("field_activity")

    @property
    def actions(self) -> DataFrame:
        """Action summary reported by sales reps, one row per clinic. The only source of territory assignments."""
        return self.table("action_summary")

    @property
    def directory(self) -> DataFrame:
        """Clinic names and sales geography, one or more rows per clinic."""
        return self.table("clinic_directory")

    @property
    def prior_pool(self) -> DataFrame:
        """Clinics recently selected for a sample or education action."""
        return self.table("prior_pool")

    @property
    def revisions(self) -> DataFrame:
        """Restated spine rows."""
        return self.table("spine_revisions")

    @property
    def exports(self) -> DataFrame:
        """Previously exported reports, identified by ``run_label``."""
        return self.table("report_exports")
