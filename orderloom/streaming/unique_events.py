"""Streaming deduplication that emits each valid order event once, on first arrival."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.dedupe import deduplicate_stream
from orderloom.orders.cleaning import DERIVED_FIELDS, clean_events
from orderloom.orders.validation import EVENT_DEDUP_KEY, filter_valid_rows
from orderloom.session import settings
from orderloom.streaming.stream_table import StreamTable

# Deduplication state is never evicted, so it would outgrow the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_DERIVED_COLUMNS = ("order_date", "is_return", "line_amount")


class UniqueEvents:
    """An append-only table of distinct valid events, regardless of how late duplicates arrive."""

    def __init__(self, spark: SparkSession, path: str):
        self.events = StreamTable(spark, path)

    def run(self, raw_stream: DataFrame) -> DataFrame:
        """Ingest new raw events and return all deduplicated events emitted so far."""
        event_keys = filter_valid_rows(clean_events(raw_stream)).select(
            *EVENT_DEDUP_KEY
        )
        derived_exprs = [
            f"{DERIVED_FIELDS[name]} AS {name}" for name in _DERIVED_COLUMNS
        ]
        with settings(raw_stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return self.events.append(
                deduplicate_stream(event_keys).selectExpr("*", *derived_exprs)
            ).read()
