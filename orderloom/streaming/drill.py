"""Fault injection for recovery testing: fail a stream between its write and checkpoint commit."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from orderloom.storage.files import next_number_blocked
from orderloom.streaming.stream_table import StreamTable


def fail_before_recording_progress(table: StreamTable, stream: DataFrame) -> None:
    """Run the next micro-batch so that its rows are written but its checkpoint commit fails.

    This triggers a real failure by occupying the next commit file's path while the query runs.
    The table must have at least one previous run, and the stream must have unprocessed data.
    """
    with next_number_blocked(table.spark, f"{table.checkpoint}/commits"):
        try:
            table.append(stream)
        except StreamingQueryException as error:
            if "CONCURRENT_STREAM_LOG_UPDATE" not in str(error):
                raise
        else:
            raise RuntimeError(
                "the stream held nothing new, so there was no update to interrupt"
            )
