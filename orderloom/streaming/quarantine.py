"""Route each ingested row to the accepted or quarantine table as it arrives."""

from typing import Self

from pyspark.sql import SparkSession

from orderloom.orders.cleaning import clean_events
from orderloom.orders.validation import rejected_rows, filter_valid_rows
from orderloom.session import run_concurrently
from orderloom.streaming.bronze import BronzeTable
from orderloom.streaming.stream_table import StreamTable


class QuarantineSplit:
    """Writes each cleaned row and its file name exactly once, to the accepted or quarantine table.

    Files are parsed once, into bronze. Each output table streams from bronze with its own
    checkpoint, so a table that falls behind in a failed run catches up in the next.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.bronze = BronzeTable(spark, f"{path}/bronze")
        self.accepted = StreamTable(spark, f"{path}/accepted")
        self.quarantine = StreamTable(spark, f"{path}/quarantine")

    def run(self, landing_path: str) -> Self:
        """Ingest new files from ``landing_path`` and route their rows."""
        cleaned_stream = clean_events(
            self.bronze.ingest(landing_path).stream(), keep=["file_name"]
        )
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(filter_valid_rows(cleaned_stream)),
            lambda: self.quarantine.append(rejected_rows(cleaned_stream)),
        )
        return self
