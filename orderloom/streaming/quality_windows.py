"""Event volume, rejections and deletes per source, in sliding windows of ingest time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.days import collect_distinct_days
from orderloom.orders.cleaning import clean_events
from orderloom.orders.volumes import outcome_counts, with_validation_outcome
from orderloom.storage.partitioned import PartitionedTable
from orderloom.storage.scratch import materialize
from orderloom.streaming.stream_table import StreamTable

_OUTCOME_COLUMNS = (
    "ingest_ts",
    "event_source",
    "has_rescued_data",
    "rejection_reason",
    "cdc_operation",
)
_COUNT_COLUMNS = ("clean_rows", "rescued_rows", "rejected_rows", "delete_rows")


class QualityWindows:
    """Counts per ``window_start`` and source. ``length`` must be a multiple of ``slide``.

    Events may arrive arbitrarily late, so windows are never finalized. The stream logs each
    event's validation outcome, and each run merges the new counts into the stored windows. Events
    are pre-aggregated into tumbling panes of ``slide`` duration, so only the panes are expanded
    into overlapping windows. Events with a null ingest time are excluded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        self.length, self.slide = length, slide
        self.fates = StreamTable(spark, f"{path}/fates")
        self.windows = PartitionedTable(
            spark, f"{path}/windows", day_column="window_start"
        )

    def run(self, raw_stream: DataFrame) -> DataFrame:
        """Process new raw events and return the updated window counts."""
        self.fates.append(
            with_validation_outcome(clean_events(raw_stream)).select(*_OUTCOME_COLUMNS)
        )
        self.fates.feed(self.windows, self._add)
        return self.windows.read()

    def _add(self, outcomes_df: DataFrame, progress: int) -> None:
        by_pane = outcomes_df.groupBy(
            self._start("ingest_ts", self.slide), "event_source"
        )
        panes_df = by_pane.agg(*outcome_counts(*_COUNT_COLUMNS))
        counts_df = panes_df.withColumn(
            "window_start", self._start("window_start", self.length)
        )
        affected_days = None
        if self.windows.version():
            counts_df = materialize(counts_df, "counts")
            affected_days = collect_distinct_days(counts_df, "window_start")
            counts_df = counts_df.unionByName(self.windows.read_days(affected_days))
        sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        totals_df = counts_df.groupBy("window_start", "event_source").agg(*sum_exprs)
        self.windows.replace_days(totals_df, affected_days, progress)

    def _start(self, time_column: str, length: str) -> Column:
        return F.window(time_column, length, self.slide)["start"].alias("window_start")
