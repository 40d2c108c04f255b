"""Alerts on order lines that are deleted soon after being inserted or updated."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import seconds_between
from orderloom.operators.days import collect_distinct_days, is_on_days
from orderloom.operators.scan import last_non_null, scan_groups
from orderloom.orders.changes import (
    LINE_KEY,
    ORDER_LINES,
    with_hashed_key,
    with_natural_key,
)
from orderloom.storage.partitioned import PartitionedTable
from orderloom.streaming.stream_table import StreamTable

_TIME_COLUMN = "cdc_sequence_ts"


class CancellationAlerts:
    """Emits one alert per line and delete timestamp at most ``within_seconds`` after an upsert.

    ``upserted_at`` and ``line_amount`` come from the latest such upsert. If several upserts share
    that timestamp, the maximum amount is used.

    A late-arriving upsert can create or correct an alert for a much earlier delete, so the job
    retains a narrow projection of all changes. A new change only affects alerts on the same day
    and the next, so only those days are recomputed.
    """

    def __init__(self, spark: SparkSession, path: str, within_seconds: int = 3600):
        if within_seconds > 24 * 3600:
            raise ValueError("alerts look back one day at most")
        self.within_seconds = within_seconds
        self.timeline = StreamTable(spark, f"{path}/timeline")
        self.alerts = PartitionedTable(spark, f"{path}/alerts", day_column="deleted_at")

    def run(self, change_stream: DataFrame) -> DataFrame:
        """Process new changes and return all stored alerts."""
        changes_df = with_natural_key(change_stream).select(
            LINE_KEY, _TIME_COLUMN, "cdc_operation", "line_amount"
        )
        self.timeline.append(changes_df).feed(self.alerts, self._recheck)
        return self.alerts.read()

    def _recheck(self, new_changes_df: DataFrame, progress: int) -> None:
        if not self.alerts.version():
            self.alerts.replace(self._find(new_changes_df), progress)
            return
        days = _with_adjacent_days(
            collect_distinct_days(new_changes_df, _TIME_COLUMN), 1
        )
        lookback_filter = is_on_days(_TIME_COLUMN, _with_adjacent_days(days, -1))
        alerts_df = self._find(
            self.timeline.read(until=progress).filter(lookback_filter)
        )
        self.alerts.replace_days(
            alerts_df.filter(is_on_days("deleted_at", days)), days, progress
        )

    def _find(self, timeline: DataFrame) -> DataFrame:
        """Find alerts with an ordered scan per line, to avoid joining deletes to all upserts."""
        scanned_df = scan_groups(
            timeline,
            [LINE_KEY],
            [_TIME_COLUMN],
            {"last": last_non_null("upsert")},
            _aggregate_by_line_and_time,
        )
        deletes_df = scanned_df.filter("deleted").selectExpr(
            LINE_KEY, f"{_TIME_COLUMN} AS deleted_at", "last.*"
        )
        elapsed_seconds = seconds_between(F.col("upserted_at"), F.col("deleted_at"))
        return with_hashed_key(
            deletes_df.filter(elapsed_seconds <= self.within_seconds)
        )


def _aggregate_by_line_and_time(timeline: DataFrame) -> DataFrame:
    """Return a ``deleted`` flag and the highest-amount ``upsert``, if any, per line and time."""
    is_delete = ORDER_LINES.is_delete()
    max_amount = F.max(F.when(~is_delete, F.col("line_amount")))
    upsert = F.struct(
        F.col(_TIME_COLUMN).alias("upserted_at"), max_amount.alias("line_amount")
    )
    return timeline.groupBy(LINE_KEY, _TIME_COLUMN).agg(
        F.bool_or(is_delete).alias("deleted"),
        F.when(max_amount.isNotNull(), upsert).alias("upsert"),
    )


def _with_adjacent_days(days: set[str], offset: int) -> set[str]:
    """Return ``days`` plus the next (1) or previous (-1) day of each, within the date range."""
    bound = (date.max if offset > 0 else date.min).isoformat()
    return days | {
        (date.fromisoformat(d) + timedelta(offset)).isoformat() for d in days - {bound}
    }
