"""Table definitions for the order line change log and latest state."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from orderloom.operators.cdc import IS_DELETE
from orderloom.orders.changes import (
    LINE_KEY,
    LINE_KEY_SQL,
    ORDER_LINES,
    SEQUENCE_FIELDS,
)
from orderloom.orders.cleaning import DERIVED_FIELDS, DEFAULT_FORMAT_SQL
from orderloom.orders.rules import CHANGE_RULES
from orderloom.storage.partitioned import PartitionedTable
from orderloom.streaming.state import LatestState
from orderloom.streaming.stream_table import StreamTable

# Clustering columns for tables that serve order lookups by customer.
CUSTOMER_CLUSTER_COLUMNS = ("customer_id", "order_date")

# Columns of a change record that are always derived from its other columns.
GENERATED_COLUMNS = {LINE_KEY: LINE_KEY_SQL, **DERIVED_FIELDS}

# Columns that are usually derivable. A line may retain an earlier change's ingest time and batch.
COLUMN_DEFAULTS = {**SEQUENCE_FIELDS, **DEFAULT_FORMAT_SQL}


def change_table(
    spark: SparkSession, path: str, cluster_by: Sequence[str] = ()
) -> StreamTable:
    """Return an append-only change table. Clustering adds a shuffle and only benefits lookups."""
    return StreamTable(
        spark, path, cluster_by, CHANGE_RULES, GENERATED_COLUMNS, COLUMN_DEFAULTS
    )


def order_line_state(spark: SparkSession, path: str) -> LatestState:
    """Return the latest line state, partitioned by order month, clustered by customer and date."""
    table = PartitionedTable(
        spark,
        path,
        CUSTOMER_CLUSTER_COLUMNS,
        generated=GENERATED_COLUMNS,
        usual=COLUMN_DEFAULTS,
        day_column="invoice_timestamp",
        set_apart=IS_DELETE,
    )
    return LatestState(table, ORDER_LINES)
