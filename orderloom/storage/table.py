"""Versioned Parquet tables with atomic commits.

``mode("overwrite")`` deletes the old data before writing the new, so a failed job leaves nothing
to read. Instead, each update stages its data in a new folder, then writes a small commit record
listing the folders to read. These contain exactly the table's rows as plain Parquet. The commit
also stores the update's data quality counts and input progress, so data and progress always stay
consistent.
"""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self, TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession

from orderloom.operators import expectations
from orderloom.operators.expectations import Expectation
from orderloom.operators.layout import cluster_by_range
from orderloom.storage.files import COMPRESSION, ROW_GROUP_OPTIONS, Journal, list_names


class Version(TypedDict):
    """A commit record. ``days`` lists the changed days, or is ``None`` if any may have changed."""

    schema: str
    folders: list[str]
    days: list[str] | None
    progress: int
    quality: list[dict]


class StagedVersion(NamedTuple):
    """Data that has been written for version ``number`` but not yet committed."""

    number: int
    schema: str
    folders: list[str]
    quality: list[dict]


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table with clustering and data quality rules.

    See ``layout.cluster_by_range`` for ``cluster_by``, ``generated`` and ``usual``.

    Each update accepts a ``progress`` marker, a writer-defined number that tracks the input
    processed so far. It starts at 0 and is left unchanged when omitted.
    """

    spark: SparkSession
    path: str
    cluster_by: Sequence[str] = ()
    rules: Sequence[Expectation] = ()
    generated: Mapping[str, str] = field(default_factory=dict)
    usual: Mapping[str, str] = field(default_factory=dict)

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._journal.last()

    def progress(self) -> int:
        """Return the progress marker committed with the current version."""
        return self._record()["progress"] if self.version() else 0

    def paths(self) -> list[str]:
        """Return the current version's folders, which can be read together as plain Parquet."""
        return [f"{self.path}/{name}" for name in self._folders()]

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version, unaffected by later updates."""
        commit = self._record(version)
        return self._scan(commit["schema"], commit["folders"])

    def read_written_after(self, version: int) -> DataFrame:
        """Read the rows in the current snapshot that were written after ``version``."""
        commit = self._record()
        old_folders = set(self._record(version)["folders"] if version else ())
        return self._scan(
            commit["schema"], [f for f in commit["folders"] if f not in old_folders]
        )

    def replace(
        self,
        df: DataFrame,
        progress: int | None = None,
        days: Collection[str] | None = None,
    ) -> Self:
        """Overwrite the entire table with ``df``.

        If only some days changed, pass them as ``days`` so that downstream tables can refresh
        incrementally.
        """
        return self._publish(self._write(df), [], progress, days)

    def append(self, df: DataFrame, progress: int | None = None) -> Self:
        """Append ``df``. New columns are allowed and are null for existing rows."""
        existing_dtypes = (
            self._scan(self._record()["schema"], []).dtypes if self.version() else []
        )
        if not set(existing_dtypes) <= set(df.dtypes):
            raise ValueError(
                f"rows appended to {self.path} must have all its columns and types"
            )
        retained_folders = self._folders()
        return self._publish(self._write(df), retained_folders, progress)

    def days_changed(self, after: int, until: int) -> set[str] | None:
        """Return the days changed by versions in ``(after, until]``, or ``None`` if unknown."""
        days_per_version = [
            self._record(version + 1)["days"] for version in range(after, until)
        ]
        return None if None in days_per_version else set().union(*days_per_version)

    def quality_counts(self) -> DataFrame:
        """Return pass and fail counts per update and rule, measured before dropping any rows."""
        return expectations.build_expectation_log(
            self.spark, [r["quality"] for r in self._journal.records()]
        )

    def unused_folders(self) -> list[str]:
        """List the folders left over from old versions and failed writes, for storage cleanup."""
        version_folders = list_names(self.spark, f"{self.path}/rows")
        all_folders = {
            f for name in version_folders for f in self._folders_in(f"rows/{name}")
        }
        return [
            f"{self.path}/{name}" for name in sorted(all_folders - set(self._folders()))
        ]

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/versions")

    def _record(self, version: int | None = None) -> Version:
        return Version(
            **self._journal.read(self.version() if version is None else version)
        )

    def _folders(self) -> list[str]:
        return self._record()["folders"] if self.version() else []

    def _scan(self, schema: str, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Cluster ``df`` for writing. Any column added here becomes a partition column."""
        return cluster_by_range(df, self.cluster_by, self.generated, usual=self.usual)

    def _folders_in(self, version_folder: str) -> list[str]:
        """Return the data folders written by a single update."""
        return [version_folder]

    def _write(self, df: DataFrame) -> StagedVersion:
        """Stage ``df`` as the next version, collecting data quality counts during the write."""
        version = self.version() + 1
        folder = f"rows/{version:08d}-{uuid.uuid4().hex}"
        metrics = Observation()
        # Observe after clustering; otherwise its sampling pass would count every row twice.
        observed_df = self._arranged(df).observe(
            metrics, *expectations.expectation_aggregates(self.rules)
        )
        partition_by = observed_df.columns[len(df.columns) :] or None
        with expectations.naming_failures(self.rules):
            writer = expectations.enforce_expectations(
                observed_df, self.rules
            ).write.options(**ROW_GROUP_OPTIONS)
            writer.parquet(
                f"{self.path}/{folder}",
                partitionBy=partition_by,
                compression=COMPRESSION,
            )
        quality = expectations.build_expectation_results(self.rules, metrics.get)
        return StagedVersion(
            version, df.schema.toNullable().toDDL(), self._folders_in(folder), quality
        )

    def _publish(
        self,
        staged: StagedVersion,
        retained_folders: Sequence[str],
        progress: int | None,
        days: Collection[str] | None = None,
    ) -> Self:
        """Commit ``retained_folders`` and the ``staged`` folders as the next version."""
        commit = Version(
            schema=staged.schema,
            folders=[*retained_folders, *staged.folders],
            days=None if days is None else sorted(days),
            progress=self.progress() if progress is None else progress,
            quality=staged.quality,
        )
        self._journal.write(staged.number, commit)
        return self
