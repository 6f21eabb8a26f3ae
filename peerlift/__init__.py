"""Sales-opportunity analytics and field-action planning on Apache Spark."""

from peerlift.settings import Settings
from peerlift.sources.tables import Sources

__all__ = ["Settings", "Sources"]
