"""Hourly sales maintained from the CDC stream, retracting corrected and cancelled order lines."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.orders.sales import hourly_sales
from orderloom.storage.partitioned import PartitionedTable
from orderloom.streaming.order_lines import order_line_state


class HourlySales:
    """Sales by hour and country for the order lines still active after all changes so far.

    Changes carry no before-image, so the job stores each line's state and recomputes the days a
    line was added to or removed from. Subtracting old values instead could never retract a NaN.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.lines = order_line_state(spark, f"{path}/lines")
        self.sales = PartitionedTable(spark, f"{path}/sales", day_column="sales_hour")

    def run(self, change_stream: DataFrame) -> DataFrame:
        """Process new changes and return the updated hourly sales."""
        self.lines.consume(change_stream).refresh(self.sales, hourly_sales)
        return self.sales.read()
