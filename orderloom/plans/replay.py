"""Replay CDC history month by month into a state table."""

from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.times import month_start
from orderloom.operators.cdc import IS_DELETE
from orderloom.operators.dedupe import deduplicate_by_max
from orderloom.operators.joins import filter_by_keys
from orderloom.orders.changes import LINE_KEY, ORDER_LINES
from orderloom.orders.cleaning import with_derived_fields
from orderloom.storage.partitioned import PartitionedTable
from orderloom.storage.scratch import materialize

_MONTH_COLUMN = "replay_month"


class MonthlyReplay:
    """Month-end order line state, built incrementally from CDC changes.

    Each month appends packed state to ``table`` only for the lines that changed, so the full
    history is barely larger than the latest snapshot. Table progress tracks the last stored month.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, day_column=_MONTH_COLUMN)

    def run(self, changes_df: DataFrame) -> Self:
        """Compute all months after the last stored month in one pass and commit them in order."""
        last_stored = self.table.progress()
        is_new = F.expr(
            f"{_MONTH_COLUMN} > '{date.fromordinal(last_stored)}'"
            if last_stored
            else "true"
        )
        packed_df = ORDER_LINES.pack(changes_df).withColumn(
            _MONTH_COLUMN, month_start("cdc_sequence_ts")
        )
        new_df = materialize(packed_df.filter(is_new), "months")
        if last_stored:
            stored_df = self.table.read().drop("change_count")
            prior_df = filter_by_keys(
                stored_df, new_df.select(LINE_KEY), new_df.count(), "semi"
            )
            states_df = ORDER_LINES.fold_by_period(new_df, _MONTH_COLUMN, prior_df)
        else:
            repeated_df, settled_df = ORDER_LINES.split_settled(new_df)
            states_df = ORDER_LINES.fold_by_period(
                repeated_df, _MONTH_COLUMN
            ).unionByName(settled_df)
        # Safe to broadcast: there is only one row per month.
        counts_df = F.broadcast(
            new_df.groupBy(_MONTH_COLUMN).agg(F.count("*").alias("change_count"))
        )
        states_df = states_df.join(counts_df, _MONTH_COLUMN)
        self.table.append_partitions(
            states_df, lambda m: date.fromisoformat(f"{m}-01").toordinal()
        )
        return self

    def lines_after(self, month: str) -> DataFrame:
        """Return the active lines as of the end of the month containing the ISO date ``month``."""
        history_df = self.table.read().filter(
            F.col(_MONTH_COLUMN) <= F.lit(month).cast("date")
        )
        state_df = deduplicate_by_max(history_df, [LINE_KEY], [_MONTH_COLUMN]).drop(
            _MONTH_COLUMN, "change_count"
        )
        return ORDER_LINES.live(ORDER_LINES.unpack(state_df))

    def report(self) -> DataFrame:
        """Return each month's change count and month-end active lines, deleted keys and amount.

        A stored row is valid from its month until the line's next version. Rows are pre-aggregated
        by validity interval, so only the aggregates are exploded into the months they cover.
        """
        stored_df = with_derived_fields(self.table.read())
        is_active = ~F.col(IS_DELETE)
        line_window = Window.partitionBy(LINE_KEY).orderBy(_MONTH_COLUMN)
        intervals_df = (
            stored_df.withColumn("until", F.lead(_MONTH_COLUMN).over(line_window))
            .groupBy(F.col(_MONTH_COLUMN).alias("since"), "until", "change_count")
            .agg(
                F.count_if(is_active).alias("live"),
                F.count_if(~is_active).alias("deleted"),
                money.total(F.when(is_active, F.col("line_amount"))).alias("amount"),
            )
        )
        return (
            intervals_df.withColumn(
                "months", stored_df.select(F.collect_set(_MONTH_COLUMN)).scalar()
            )
            .withColumn(_MONTH_COLUMN, F.explode("months"))
            .filter(
                f"{_MONTH_COLUMN} >= since AND (until IS NULL OR {_MONTH_COLUMN} < until)"
            )
            .groupBy(_MONTH_COLUMN)
            .agg(
                F.max_by("change_count", "since").alias("change_count"),
                F.sum("live").alias("live_lines"),
                F.sum("deleted").alias("deleted_keys"),
                money.total("amount").alias("live_amount"),
            )
        )
