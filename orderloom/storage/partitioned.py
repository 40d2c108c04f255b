"""Tables partitioned by month or day, where updates rewrite only the affected partitions."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.days import is_on_days
from orderloom.operators.layout import cluster_by_range
from orderloom.storage.files import list_names
from orderloom.storage.table import Table

_PARTITION_COLUMN = "period"
_ISOLATED_SUFFIX = "-apart"

# Length of the ISO date prefix used as the partition value.
_PERIOD_NAME_LENGTHS = {"month": len("2000-01"), "day": len("2000-01-01")}


@dataclass(frozen=True, kw_only=True)
class PartitionedTable(Table):
    """A table partitioned by the ``period`` of ``day_column``, a non-null date or timestamp.

    Rows are clustered within each partition. Rows matching the SQL predicate ``set_apart`` are
    internal to the writer: they are stored in separate folders, which ``paths`` excludes.
    """

    day_column: str
    period: Literal["month", "day"] = "month"
    set_apart: str = "false"

    def paths(self) -> list[str]:
        """Return the current version's Parquet folders, excluding those of ``set_apart`` rows."""
        return [path for path in super().paths() if not path.endswith(_ISOLATED_SUFFIX)]

    def read_partitions(
        self, days: Collection[str] | None, version: int | None = None
    ) -> DataFrame:
        """Read the full partitions containing ``days``, or all partitions if it is ``None``."""
        commit = self._record(version)
        return self._scan(
            commit["schema"], list(filter(self._holds(days), commit["folders"]))
        )

    def read_days(
        self, days: Collection[str] | None, version: int | None = None
    ) -> DataFrame:
        """Read the rows for ``days``, pruning other partitions before listing files."""
        return self.read_partitions(days, version).filter(
            is_on_days(self.day_column, days)
        )

    def replace_partitions(
        self, df: DataFrame, days: Collection[str], progress: int | None = None
    ) -> Self:
        """Overwrite the partitions containing ``days`` with ``df``, leaving the rest untouched."""
        is_replaced = self._holds(days)
        retained_folders = [
            folder for folder in self._folders() if not is_replaced(folder)
        ]
        staged = self._write(df)
        if not all(map(is_replaced, staged.folders)):
            raise ValueError(
                f"rows for {self.path} lie outside the partitions that they replace"
            )
        return self._publish(staged, retained_folders, progress, days)

    def replace_days(
        self, df: DataFrame, days: Collection[str] | None, progress: int | None = None
    ) -> Self:
        """Overwrite the rows for ``days``. Any of those days missing from ``df`` is deleted."""
        if days is None or not self.version():
            return self.replace(df, progress)
        if self.period != "day":
            other_days_df = self.read_partitions(days).filter(
                ~is_on_days(self.day_column, days)
            )
            df = df.unionByName(other_days_df)
        return self.replace_partitions(df, days, progress)

    def remove_rows(
        self, condition: Column, days: Collection[str] | None = None
    ) -> Self:
        """Delete the rows matching ``condition``, which must never evaluate to null.

        Only folders containing matching rows are rewritten. See ``replace`` for ``days``.
        """
        commit = self._record()
        partitions_df = (
            self.read().filter(condition).select(self._partition_name()).distinct()
        )
        suffixes = tuple(
            f"/{_PARTITION_COLUMN}={name}" for (name,) in partitions_df.collect()
        )
        affected_folders = [
            folder for folder in commit["folders"] if folder.endswith(suffixes)
        ]
        retained_folders = [
            folder for folder in commit["folders"] if not folder.endswith(suffixes)
        ]
        remaining_df = self._scan(commit["schema"], affected_folders).filter(~condition)
        return self._publish(self._write(remaining_df), retained_folders, None, days)

    def append_partitions(
        self, df: DataFrame, get_progress: Callable[[str], int]
    ) -> Self:
        """Write ``df`` in a single job, then commit each partition separately, oldest first.

        ``get_progress`` maps a partition value, such as ``2025-03``, to its progress marker.
        """
        staged = self._write(df)
        for version, folder in enumerate(staged.folders, staged.number):
            staged_partition = staged._replace(number=version, folders=[folder])
            self._publish(
                staged_partition, self._folders(), get_progress(self._period_of(folder))
            )
        return self if self.version() else self._publish(staged, [], None)

    def _period_of(self, folder: str) -> str:
        return folder.rpartition("=")[2].removesuffix(_ISOLATED_SUFFIX)

    def _holds(self, days: Collection[str] | None) -> Callable[[str], bool]:
        periods = {day[: _PERIOD_NAME_LENGTHS[self.period]] for day in days or ()}
        return lambda folder: days is None or self._period_of(folder) in periods

    def _partition_name(self) -> Column:
        period_sql = f"left(string(date({self.day_column})), {_PERIOD_NAME_LENGTHS[self.period]})"
        return F.expr(f"{period_sql} || if({self.set_apart}, '{_ISOLATED_SUFFIX}', '')")

    def _arranged(self, df: DataFrame) -> DataFrame:
        cluster_columns = [_PARTITION_COLUMN, *(self.cluster_by or [self.day_column])]
        with_partition_df = df.withColumn(_PARTITION_COLUMN, self._partition_name())
        return cluster_by_range(
            with_partition_df, cluster_columns, self.generated, usual=self.usual
        )

    def _folders_in(self, version_folder: str) -> list[str]:
        names = list_names(
            self.spark, f"{self.path}/{version_folder}", f"{_PARTITION_COLUMN}=*"
        )
        return [f"{version_folder}/{name}" for name in sorted(names)]
