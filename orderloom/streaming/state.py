"""Persisted latest state of a CDC flow."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.cdc import IS_DELETE, ChangeFlow
from orderloom.operators.days import collect_distinct_days
from orderloom.operators.joins import filter_by_keys
from orderloom.storage.partitioned import PartitionedTable
from orderloom.storage.scratch import materialize, temporary_scratch
from orderloom.streaming.stream_table import StreamTable


@dataclass(frozen=True)
class LatestState:
    """CDC state with one row per key in ``table``, whose day column must exist in packed changes.

    Deleted keys are retained as tombstones so that an older, late-arriving upsert cannot reinsert
    them. ``read`` filters them out. The table tracks progress for a single stream, so use either
    ``consume`` or ``follow`` on a given state, never both; ``merge`` can be used at any time.
    """

    table: PartitionedTable
    flow: ChangeFlow

    @property
    def path(self) -> str:
        """The directory of the state table."""
        return self.table.path

    @property
    def cluster_by(self) -> Sequence[str]:
        """The clustering columns within each partition."""
        return self.table.cluster_by

    def paths(self) -> list[str]:
        """Return the directories that contain only the live rows."""
        return self.table.paths()

    def read(self) -> DataFrame:
        """Return the live rows, excluding tombstones."""
        return self.flow.live(self.table.read())

    def consume(self, change_stream: DataFrame) -> Self:
        """Merge the changes that have arrived on the stream since the last call."""
        staging_table = StreamTable(self.table.spark, f"{self.path}/inbox")
        staging_table.append(self.flow.pack(change_stream)).feed(
            self.table, self._merge_packed
        )
        return self

    def follow(self, changes: StreamTable) -> Self:
        """Merge the rows appended to a change table since the last call."""
        changes.feed(
            self.table,
            lambda df, progress: self._merge_packed(self.flow.pack(df), progress),
        )
        return self

    def merge(self, changes: DataFrame) -> Self:
        """Idempotently merge changes, however late, without needing the change history."""
        with temporary_scratch(self.table.spark):
            self._merge_packed(materialize(self.flow.pack(changes), "delivery"))
        return self

    def refresh(
        self, view: PartitionedTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally refresh ``view`` to ``transform(live rows)``, rebuilding changed days.

        Each day of the view must depend only on that day's rows. The view records the state
        version it reflects as its progress, so it catches up after a missed or failed refresh.
        """
        applied_version = view.progress()
        current_version = self.table.version()
        if applied_version < current_version:
            days = self.table.days_changed(applied_version, current_version)
            live_df = self.flow.live(self.table.read_days(days, current_version))
            view.replace_days(transform(live_df), days, progress=current_version)

    def forget_deleted(self, is_expired: Column) -> DataFrame:
        """Purge the tombstones that match ``is_expired`` and return their keys.

        This bounds the state size, but any subsequent upsert, however old, reinserts a purged key.
        """
        state_df = self.table.read()
        should_purge = F.col(IS_DELETE) & F.coalesce(is_expired, F.lit(False))
        self.table.remove_rows(should_purge, days=())
        return state_df.filter(should_purge).select(*self.flow.keys)

    def _merge_packed(self, changes: DataFrame, progress: int | None = None) -> None:
        """Merge materialized, packed changes by rewriting their keys' old and new partitions.

        Only the changed keys are merged. Other rows in the affected partitions are copied, and
        only keys and days are read from the remaining partitions.
        """
        flow = self.flow
        table = self.table
        day_column = self.table.day_column
        if not table.version():
            with temporary_scratch(table.spark):
                repeated_df, resolved_df = flow.split_settled(changes)
                state_df = flow.fold_packed(repeated_df).unionByName(resolved_df)
                table.replace(flow.unpack(state_df), progress)
            return
        keys = changes.select(*flow.keys)
        count = changes.count()
        existing_df = filter_by_keys(flow.pack(table.read()), keys, count, "semi")
        days = collect_distinct_days(
            existing_df.select(day_column).union(changes.select(day_column)), day_column
        )

        affected_df = flow.pack(table.read_partitions(days))
        matched_df, unmatched_df = (
            filter_by_keys(affected_df, keys, count, how) for how in ("semi", "anti")
        )
        merged_df = flow.fold_packed(changes, matched_df).unionByName(unmatched_df)
        table.replace_partitions(flow.unpack(merged_df), days, progress)
