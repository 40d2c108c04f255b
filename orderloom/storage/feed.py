"""Change data feed that lets downstream consumers update their tables incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.diff import mark_as_inserts, diff_snapshots
from orderloom.storage.partitioned import PartitionedTable
from orderloom.storage.table import Table


@dataclass(frozen=True)
class ChangeFeed:
    """Row-level changes between consecutive table versions, persisted for consumers."""

    source: PartitionedTable
    keys: Sequence[str]

    def version(self) -> int:
        """Return the latest version published to the feed."""
        return self._store.progress()

    def publish(self) -> None:
        """Append the changes for every source version not yet in the feed."""
        pending_versions = range(self._store.version() + 1, self.source.version() + 1)
        for feed_version, source_version in enumerate(
            pending_versions, self.version() + 1
        ):
            changes_df = self._changes(source_version).withColumn(
                "commit_version", F.lit(feed_version)
            )
            self._store.append(changes_df, progress=feed_version)

    def take_over(self, previous: Self) -> None:
        """Initialise a new source table and feed from ``previous``, which must be fully published.

        Version numbering continues from the previous feed, so consumer checkpoints stay valid.
        """
        self.source.replace(previous.source.read())
        self._store.replace(previous.read(), progress=previous.version())

    def read(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Read changes after version ``after``, up to and including ``until`` (default: latest)."""
        until = self.version() if until is None else until
        return self._store.read().filter(
            F.col("commit_version").between(after + 1, until)
        )

    def snapshot(self, version: int) -> DataFrame:
        """Read the source table as of a feed version, for bootstrapping a consumer."""
        version_offset = self.version() - self._store.version()
        return self.source.read(version - version_offset)

    @property
    def _store(self) -> Table:
        return Table(self.source.spark, f"{self.source.path}/feed")

    def _changes(self, version: int) -> DataFrame:
        if version == 1:
            return mark_as_inserts(self.source.read(1))
        days = self.source.days_changed(version - 1, version)
        before_df, after_df = (
            self.source.read_days(days, v) for v in (version - 1, version)
        )
        return diff_snapshots(before_df, after_df, self.keys)
