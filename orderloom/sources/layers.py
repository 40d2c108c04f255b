"""Pipeline layers computed from a data directory's raw events without being persisted."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.skew import HotKeys
from orderloom.orders.changes import to_changes, get_credit_lines, hot_lines, live_lines
from orderloom.orders.cleaning import clean_events
from orderloom.orders.sales import daily_sales
from orderloom.orders.validation import filter_valid_rows
from orderloom.session import size_session_for_input
from orderloom.sources.datasets import EVENTS, read_tables, table_path
from orderloom.storage.files import total_bytes


class Layers:
    """Lazy views over the union of the named event tables (``order_events`` by default)."""

    def __init__(self, spark: SparkSession, data_dir: str, *names: str):
        names = names or (EVENTS,)
        self.n_bytes = sum(
            total_bytes(spark, table_path(data_dir, name)) for name in names
        )
        self.raw = read_tables(
            size_session_for_input(spark, self.n_bytes), data_dir, *names
        )

    @cached_property
    def clean(self) -> DataFrame:
        """One clean row per raw event."""
        return clean_events(self.raw)

    @cached_property
    def valid(self) -> DataFrame:
        """The clean rows that pass validation."""
        return filter_valid_rows(self.clean)

    @cached_property
    def changes(self) -> DataFrame:
        """The valid rows as upserts and deletes."""
        return to_changes(self.valid)

    @cached_property
    def hot_lines(self) -> HotKeys:
        """Skewed order line keys, detected before validation so only three columns are read."""
        return hot_lines(self.clean)

    @cached_property
    def lines(self) -> DataFrame:
        """The active order lines after applying all changes."""
        return live_lines(self.changes)

    @cached_property
    def credits(self) -> DataFrame:
        """The latest change for each credit note line."""
        return get_credit_lines(self.changes)

    @cached_property
    def daily_sales(self) -> DataFrame:
        """Sales from active order lines, aggregated by day and country."""
        return daily_sales(self.lines)
