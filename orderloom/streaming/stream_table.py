"""Append-only tables written by successive runs of a streaming query."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.operators import expectations
from orderloom.operators.expectations import Expectation
from orderloom.operators.layout import cluster_by_range
from orderloom.session import size_session_for_input
from orderloom.sources.streams import file_stream
from orderloom.storage.files import (
    COMPRESSION,
    Journal,
    exists,
    list_names,
    total_bytes,
)
from orderloom.storage.table import Table


@dataclass(frozen=True)
class StreamTable:
    """A checkpointed Parquet file sink with exactly-once writes.

    Rows are partitioned by run number, so incremental reads can prune earlier runs. A run is
    committed only on success; after a failure, the next attempt resumes it under the same number.

    ``rules`` are evaluated on each run's stored rows, so restarts cannot skip or double-count any.
    They must be ``warn`` rules; apply ``expectations.enforce_expectations`` to the stream for others.
    """

    spark: SparkSession
    path: str
    cluster_by: Sequence[str] = ()
    rules: Sequence[Expectation] = ()
    generated: Mapping[str, str] = field(default_factory=dict)
    usual: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(rule.action != "warn" for rule in self.rules):
            raise ValueError("a stream table only takes warn rules")

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the streaming query."""
        return f"{self.path}/checkpoint"

    @property
    def _rows(self) -> str:
        return f"{self.path}/rows"

    @property
    def _runs(self) -> Journal:
        return Journal(self.spark, f"{self.path}/runs")

    def append(self, stream: DataFrame) -> Self:
        """Append all data currently available on the stream, then stop."""
        with self.running(stream, availableNow=True) as query:
            query.awaitTermination()
        return self

    @contextmanager
    def running(self, stream: DataFrame, **trigger) -> Iterator[StreamingQuery]:
        """Run the query with the given trigger, ending the run when the context exits."""
        run_no = self._runs.last() + 1
        query = (
            cluster_by_range(stream, self.cluster_by, self.generated, usual=self.usual)
            .withColumn("run_no", F.lit(run_no))
            .writeStream.partitionBy("run_no")
            .option("compression", COMPRESSION)
            .trigger(**trigger)
            .start(self._rows, format="parquet", checkpointLocation=self.checkpoint)
        )
        try:
            yield query
        finally:
            query.stop()
        query.awaitTermination()
        quality = self._judge(run_no, stream.schema) if self.rules else []
        self._runs.write(
            run_no, {"schema": stream.schema.jsonValue(), "quality": quality}
        )

    def read_with_runs(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Return the rows of committed runs later than ``after``, including ``run_no``."""
        until = self._runs.last() if until is None else until
        return self._scan(self._schema()).filter(
            F.col("run_no").between(after + 1, until)
        )

    def read(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Return the same rows as ``read_with_runs``, without the ``run_no`` column."""
        return self.read_with_runs(after, until).drop("run_no")

    def stream(self) -> DataFrame:
        """Read the table as a streaming source for a downstream query."""
        reader = file_stream(self.spark, self._rows).schema(
            _with_run_no(self._schema())
        )
        return reader.parquet(self._rows).drop("run_no")

    def sized(self) -> Self:
        """Return this table bound to a session with enough parallelism for its size."""
        return replace(
            self,
            spark=size_session_for_input(
                self.spark, total_bytes(self.spark, self.path)
            ),
        )

    def paths(self) -> list[str]:
        """Return the directories and files from which any Parquet reader can load the table.

        Only Spark's sink log distinguishes committed files from those left by a failed attempt.
        If a run's directory contains orphan files, its committed files are listed individually.
        """
        committed = {
            file.rpartition("/")[2] for file in self._scan(self._schema()).inputFiles()
        }
        paths = []
        for run_no in range(1, self._runs.last() + 1):
            run_dir = f"{self._rows}/run_no={run_no}"
            names = set(list_names(self.spark, run_dir, "*.parquet"))
            all_committed = names and names <= committed
            paths += (
                [run_dir]
                if all_committed
                else [f"{run_dir}/{n}" for n in sorted(names & committed)]
            )
        return paths

    def feed(self, target: Table, update: Callable[[DataFrame, int], object]) -> None:
        """Call ``update(df, progress)`` with the rows that ``target`` has not processed yet.

        ``update`` must commit ``progress`` atomically with its result. Each row is then applied
        exactly once, even if the job is interrupted. This is a no-op if the target is up to date.
        """
        applied_run = target.progress()
        latest_run = self._runs.last()
        new_run_dirs = (
            f"{self._rows}/run_no={run_no}"
            for run_no in range(applied_run + 1, latest_run + 1)
        )
        if not applied_run or any(
            exists(self.spark, run_dir) for run_dir in new_run_dirs
        ):
            update(self.sized().read(applied_run, latest_run), latest_run)

    def quality_counts(self) -> DataFrame:
        """Return the passed and failed row counts per run and rule."""
        return expectations.build_expectation_log(
            self.spark, [r["quality"] for r in self._runs.records()]
        )

    def _judge(self, run_no: int, schema: StructType) -> list[dict]:
        run_df = self._scan(schema).filter(F.col("run_no") == run_no)
        counts = run_df.agg(*expectations.expectation_aggregates(self.rules)).first()
        return expectations.build_expectation_results(self.rules, counts)

    def _schema(self) -> StructType:
        return StructType.fromJson(self._runs.read(self._runs.last())["schema"])

    def _scan(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(_with_run_no(schema)).parquet(self._rows)


def _with_run_no(schema: StructType) -> StructType:
    return StructType([*schema]).add("run_no", "integer")
