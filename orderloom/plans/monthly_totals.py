"""Maintain totals by month and country from the daily sales change feed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import money
from orderloom.functions.times import month_start
from orderloom.operators.diff import change_sign
from orderloom.storage.feed import ChangeFeed
from orderloom.storage.table import Table

_COUNT_COLUMNS = ("order_lines_count", "units_sold")
_AMOUNT_COLUMNS = ("gross_sales_amount", "gross_sales_change")


@dataclass(frozen=True)
class MonthlyTotals:
    """Totals bootstrapped from a daily sales snapshot, then updated only from its change feed.

    ``gross_sales_change`` is the net change since that snapshot. A month with no remaining lines
    is kept with zero totals. The table's progress records the last applied feed version, so a
    restart never applies a version twice.
    """

    table: Table
    feed: ChangeFeed

    def catch_up(self) -> None:
        """Load the snapshot on the first call, and apply new feed versions on subsequent calls."""
        applied_version = self.table.progress()
        latest_version = self.feed.version()
        if applied_version == latest_version:
            return
        if applied_version:
            deltas_df = _compute_signed_deltas(
                self.feed.read(applied_version, latest_version), change_sign()
            )
            deltas_df = deltas_df.withColumn(
                "gross_sales_change", F.col("gross_sales_amount")
            )
            partials_df = self.table.read().unionByName(deltas_df)
        else:
            snapshot_df = _compute_signed_deltas(
                self.feed.snapshot(latest_version), F.lit(1)
            )
            partials_df = snapshot_df.withColumn("gross_sales_change", F.lit(0.0))
        totals_df = partials_df.groupBy("order_month", "country").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
            *(money.total(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
        self.table.replace(totals_df, progress=latest_version)


def _compute_signed_deltas(daily_df: DataFrame, sign: Column) -> DataFrame:
    signed_cols = [
        (sign * F.col(name)).alias(name)
        for name in (*_COUNT_COLUMNS, "gross_sales_amount")
    ]
    return daily_df.select(
        month_start("order_date").alias("order_month"), "country", *signed_cols
    )
