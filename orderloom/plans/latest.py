"""Queries that build the latest order line state and merge new batches into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import filter_by_keys
from orderloom.operators.layout import cluster_by_range
from orderloom.orders.changes import (
    LINE_KEY,
    ORDER_LINES,
    build_line_history,
    get_active_lines_before,
    build_order_changes,
    is_sequenced_before,
)
from orderloom.orders.validation import rejected_rows
from orderloom.plans.replay import MonthlyReplay
from orderloom.plans.warehouse import Warehouse
from orderloom.session import run_concurrently, estimate_task_count
from orderloom.sources.datasets import BACKFILL, EVENTS, NEW_EVENTS, stream_tables
from orderloom.sources.layers import Layers
from orderloom.storage.scratch import new_scratch_path
from orderloom.storage.table import Table
from orderloom.streaming.order_lines import CUSTOMER_CLUSTER_COLUMNS, GENERATED_COLUMNS
from orderloom.streaming.state import LatestState


def silver_orders_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC stream to the order line state table and return the active lines."""
    changes_df = build_order_changes(stream_tables(spark, data_dir, EVENTS))
    return Warehouse.scratch(spark).latest.consume(changes_df).read()


def latest_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next batch into the state table without rereading the history."""
    return (
        _build_initial_state(spark, data_dir)
        .merge(Layers(spark, data_dir, NEW_EVENTS).changes)
        .read()
    )


def latest_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an untyped legacy export into the state table and quarantine its invalid rows."""
    backfill = Layers(spark, data_dir, BACKFILL)
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"))
    state, _ = run_concurrently(
        spark,
        lambda: _build_initial_state(spark, data_dir),
        lambda: quarantine.replace(rejected_rows(backfill.clean)),
    )
    return state.merge(backfill.changes).read()


def cdc_tombstone_retention(
    spark: SparkSession, data_dir: str, deleted_before: str = "2025-12-01"
) -> DataFrame:
    """Purge tombstones older than ``deleted_before``, merge the next batch and list all keys."""
    state = _build_initial_state(spark, data_dir)
    purged_df = state.forget_deleted(is_sequenced_before(deleted_before))
    state.merge(Layers(spark, data_dir, NEW_EVENTS).changes)
    is_live = (~ORDER_LINES.is_delete()).alias("is_live")
    keys_df = state.table.read().select(LINE_KEY, is_live, "cdc_sequence_ts")
    purged_count = purged_df.count()
    reinserted_df, other_df = (
        filter_by_keys(keys_df, purged_df, purged_count, how)
        for how in ("semi", "anti")
    )
    return reinserted_df.selectExpr("*", "true AS was_forgotten").union(
        other_df.selectExpr("*", "false")
    )


def latest_state_as_of(
    spark: SparkSession, data_dir: str, moment: str = "2025-07-01"
) -> DataFrame:
    """Rebuild the active lines as of ``moment`` (exclusive)."""
    return get_active_lines_before(Layers(spark, data_dir).changes, moment)


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history: every version of each order line with its validity period."""
    layers = Layers(spark, data_dir)
    history_df = build_line_history(layers.changes, layers.hot_lines)
    return Table(spark, new_scratch_path(spark, "history")).replace(history_df).read()


def latest_clustered_layout(
    spark: SparkSession,
    data_dir: str,
    events_per_file: int = 5_000_000,
    min_files: int = 8,
) -> DataFrame:
    """Cluster active lines by customer and date into balanced files and report each line's file."""
    layers = Layers(spark, data_dir)
    output_dir = new_scratch_path(spark, "clustered")
    # Each file is sorted by a single task, so use at least as many files as the estimated tasks.
    num_files = max(
        min_files,
        layers.raw.count() // events_per_file,
        estimate_task_count(layers.n_bytes),
    )
    # Including the remaining key columns lets a hot customer's busiest day span multiple files.
    clustered_df = cluster_by_range(
        layers.lines,
        (*CUSTOMER_CLUSTER_COLUMNS, "invoice_no", "stock_code"),
        GENERATED_COLUMNS,
        num_files,
    )
    clustered_df.write.parquet(output_dir)
    stored_df = spark.read.schema(clustered_df.schema).parquet(output_dir)
    file_id = F.col("_metadata.file_name").alias("file_id")
    return stored_df.select(LINE_KEY, *CUSTOMER_CLUSTER_COLUMNS, "line_amount", file_id)


def latest_monthly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changes month by month into a state table and report on it after each month."""
    replay = MonthlyReplay(spark, new_scratch_path(spark, "replay"))
    return replay.run(Layers(spark, data_dir).changes).report()


def _build_initial_state(spark: SparkSession, data_dir: str) -> LatestState:
    return Warehouse.scratch(spark).latest.merge(Layers(spark, data_dir).changes)
