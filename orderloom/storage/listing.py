"""A table catalog that lets other jobs locate and read tables without this library.

Each location has a ``published`` folder of numbered JSON manifests. The highest-numbered one maps
each table name to its ``description``, ``clustered_by`` and ``paths``. The paths are relative to
the location, and reading them together as plain Parquet returns exactly the table's rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession

from orderloom.storage.files import Journal


class CatalogEntry(TypedDict):
    """The metadata a consumer needs to read a table."""

    description: str
    clustered_by: list[str]
    paths: list[str]


@dataclass(frozen=True)
class TableCatalog:
    """A catalog of the tables published at ``location``."""

    spark: SparkSession
    location: str

    def publish(self, entries: Mapping[str, CatalogEntry]) -> None:
        """Atomically replace the catalog entries, skipping the write if they are unchanged."""
        latest_version = self._journal.last()
        if not latest_version or self._journal.read(latest_version) != entries:
            self._journal.write(latest_version + 1, dict(entries))

    def entries(self) -> dict[str, CatalogEntry]:
        """Return the current entries, keyed by table name."""
        return self._journal.read(self._journal.last())

    def read(self, entry: CatalogEntry) -> DataFrame:
        """Read an entry as plain Parquet. With no paths, the result has no rows or columns."""
        paths = [f"{self.location}/{path}" for path in entry["paths"]]
        if not paths:
            return self.spark.range(0).select()
        return self.spark.read.parquet(*paths, mergeSchema=True)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.location}/published")
