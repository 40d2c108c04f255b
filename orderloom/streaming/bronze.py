"""The raw (bronze) table of order events, loaded from the landing folder."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.rescue import cast_records
from orderloom.orders.cleaning import cast_events
from orderloom.orders.schema import EVENT_TYPES
from orderloom.sources.landing import (
    get_block_headers,
    parse_stored_lines,
    stream_lines,
    list_ignored_files,
    exclude_files,
)
from orderloom.sources.streams import stream_parquet
from orderloom.storage.files import Journal, make_folder
from orderloom.storage.table import Table
from orderloom.streaming.evolution import infer_new_columns
from orderloom.streaming.stream_table import StreamTable

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeTable(StreamTable):
    """A table with one row per data line in each landing file, tagged with its ``file_name``.

    The schema combines the ``declared`` columns with those inferred from the files. ``history`` is
    the path of a Parquet table of raw events, which the first run backfills with null file names.
    """

    history: str | None = None
    declared: Mapping[str, str] = field(default_factory=EVENT_TYPES.copy)

    def ingest(self, landing_path: str, add_columns: bool = False) -> Self:
        """Incrementally ingest new files from ``landing_path``, leaving the source files in place.

        All files are processed the same way regardless of size. One stream stores the raw lines,
        split across as many tasks as needed. The headers are then extracted, and a second stream
        parses and casts the lines.

        With ``add_columns``, unknown header names become columns instead of rescued data. Added
        columns are permanent and are null for existing rows. Files that Spark cannot read because
        of their names are logged and skipped without blocking other files.
        """
        for name in list_ignored_files(self.spark, landing_path):
            _log.warning("%s/%s is not loaded until it is renamed", landing_path, name)
        if self.history and not self._history.version():
            events_df = cast_events(self.spark.read.parquet(self.history))
            self._history.replace(
                events_df.select(F.lit(None).cast("string").alias("file_name"), "*")
            )

        landing_stream = stream_lines(self.spark, landing_path)
        if self._inherited_files.version():
            landing_stream = exclude_files(landing_stream, self._inherited_files.read())
        lines_table = StreamTable(self.spark, f"{self.path}/lines")
        unparsed_df = lines_table.append(landing_stream).read(after=self._runs.last())
        headers = get_block_headers(unparsed_df)
        if add_columns:
            self._learn_columns(parse_stored_lines(unparsed_df, headers))
        inferred = self.learned_columns()
        records_df = parse_stored_lines(lines_table.stream(), headers)
        types = {**self.declared, **inferred}
        return self.append(
            cast_records(records_df, types, keep=["file_name"], inferred=inferred)
        )

    def take_over(self, previous_table: Self, df: DataFrame) -> Self:
        """Initialize a new table with ``df``, a subset of ``previous_table``, as its first run.

        Inferred columns carry over, and files with rows in the previous table are never reloaded.
        """
        ingested_files_df = previous_table.read().select("file_name").dropna()
        if previous_table._inherited_files.version():
            ingested_files_df = ingested_files_df.union(
                previous_table._inherited_files.read()
            )
        self._inherited_files.replace(ingested_files_df.distinct())
        self._columns.write(1, previous_table.learned_columns())
        self._history.replace(df)
        empty_landing_path = f"{self.path}/no_files"
        make_folder(self.spark, empty_landing_path)
        return self.ingest(empty_landing_path)

    def learned_columns(self) -> dict[str, str]:
        """Return the names and types of the columns added by schema evolution."""
        latest_version = self._columns.last()
        return self._columns.read(latest_version) if latest_version else {}

    def paths(self) -> list[str]:
        """Return the table's folders and files, which can be read together as plain Parquet."""
        return self._history.paths() + super().paths()

    def read(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Read the rows from runs later than ``after``. The backfill is part of the first run."""
        ingested_df = super().read(after, until)
        if after or not self._history.version():
            return ingested_df
        return ingested_df.unionByName(self._history.read(), allowMissingColumns=True)

    def stream(self) -> DataFrame:
        """Return the backfilled and ingested rows as a single stream."""
        ingested_stream = super().stream()
        if not self._history.version():
            return ingested_stream
        history_stream = stream_parquet(self.spark, *self._history.paths())
        return ingested_stream.unionByName(history_stream, allowMissingColumns=True)

    @property
    def _history(self) -> Table:
        return Table(self.spark, f"{self.path}/history")

    @property
    def _inherited_files(self) -> Table:
        return Table(self.spark, f"{self.path}/inherited_files")

    @property
    def _columns(self) -> Journal:
        return Journal(self.spark, f"{self.path}/columns")

    def _learn_columns(self, df: DataFrame) -> None:
        """Persist new columns before writing any rows, so their types are stable on restart."""
        inferred = self.learned_columns()
        if new_columns := infer_new_columns(
            df, ["file_name", "run_no", *self.declared, *inferred]
        ):
            self._columns.write(self._columns.last() + 1, inferred | new_columns)
