"""Sessionize events by source. Gaps between sessions indicate feed outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.text import has_text
from orderloom.functions.times import seconds_between, whole_seconds_between
from orderloom.orders.cleaning import clean_events
from orderloom.storage.table import Table
from orderloom.streaming.stream_table import StreamTable


class SourceActivity:
    """Tracks sessions that end when a source is inactive for more than ``max_gap_seconds``.

    A session window would sort all of a source's events in one task. Instead, the stream logs each
    event's source and ingest time, and each run pre-aggregates its new events into one stored span
    per source and time bucket. Buckets are ``max_gap_seconds`` long, so they cannot contain a
    longer gap. Only the spans are sorted, and the time range bounds their number per source.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_gap_seconds: int = 12 * 3600
    ):
        self.max_gap_seconds = max_gap_seconds
        self.heard = StreamTable(spark, f"{path}/heard")
        self.spans = Table(spark, f"{path}/spans")

    def run(self, raw_stream: DataFrame) -> DataFrame:
        """Process new raw events, including invalid ones, and return all sessions so far."""
        events_df = clean_events(raw_stream).filter(has_text("event_source"))
        self.heard.append(events_df.select("event_source", "ingest_ts")).feed(
            self.spans, self._add
        )
        return self._unite(
            self.spans.read()
            .groupBy("event_source", "stretch")
            .agg(*_merged_span_aggregates())
        )

    def _add(self, events_df: DataFrame, progress: int) -> None:
        bucket_start = F.window("ingest_ts", f"{self.max_gap_seconds} seconds")["start"]
        spans_df = events_df.groupBy("event_source", bucket_start.alias("stretch")).agg(
            F.min("ingest_ts").alias("first_ingest_ts"),
            F.max("ingest_ts").alias("last_ingest_ts"),
            F.count("*").alias("event_count"),
        )
        self.spans.append(spans_df, progress)

    def _unite(self, spans_df: DataFrame) -> DataFrame:
        """Merge consecutive spans at most ``max_gap_seconds`` apart into sessions."""
        start = F.col("first_ingest_ts")
        source_window = Window.partitionBy("event_source").orderBy(start)
        prev_end = F.lag("last_ingest_ts").over(source_window)
        return (
            spans_df.withColumn(
                "opens", seconds_between(prev_end, start) > self.max_gap_seconds
            )
            .withColumn("period", F.count_if("opens").over(source_window))
            .groupBy("event_source", "period")
            .agg(*_merged_span_aggregates())
            .withColumn("silence_seconds", whole_seconds_between(prev_end, start))
            .drop("period")
        )


def _merged_span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge multiple spans into one."""
    return [
        F.min("first_ingest_ts").alias("first_ingest_ts"),
        F.max("last_ingest_ts").alias("last_ingest_ts"),
        F.sum("event_count").alias("event_count"),
    ]
