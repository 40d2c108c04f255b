"""Silver layer queries that clean and validate raw events and convert them to CDC changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.orders.changes import LINE_KEY, build_order_changes, with_natural_key
from orderloom.orders.repair import build_quarantine_rows
from orderloom.orders.validation import distinct_events, with_rejection_reason
from orderloom.orders.volumes import outcome_counts, build_schema_audit
from orderloom.plans.quarantine import replay_quarantine
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.datasets import BACKFILL, EVENTS, NEW_EVENTS, stream_tables
from orderloom.sources.layers import Layers
from orderloom.storage.scratch import new_scratch_path
from orderloom.storage.table import Table
from orderloom.streaming.drill import fail_before_recording_progress
from orderloom.streaming.order_lines import change_table


def silver_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the raw events and write them to the clean table."""
    return Warehouse.scratch(spark).clean.replace(Layers(spark, data_dir).clean).read()


def silver_orders_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine events that fail validation, each with its first matching rejection reason."""
    rejected_df = build_quarantine_rows(Layers(spark, data_dir).clean)
    return (
        Warehouse.scratch(spark)
        .rejected.replace(rejected_df)
        .read()
        .drop("original_reason")
    )


def silver_orders_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and store the valid events, keeping the latest delivery of each."""
    final_df = distinct_events(Layers(spark, data_dir).valid)
    return Warehouse.scratch(spark).final.replace(final_df).read()


def silver_orders_cdc_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw events into the change table as keyed and sequenced upserts and deletes."""
    changes_df = build_order_changes(stream_tables(spark, data_dir, EVENTS))
    return Warehouse.scratch(spark).changes.append(changes_df).read()


def silver_orders_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the columns of the raw and clean layers with their total and rescued row counts."""
    layers = Layers(spark, data_dir)
    return (
        Warehouse.scratch(spark)
        .audit.replace(build_schema_audit(layers.raw, layers.clean))
        .read()
    )


def untyped_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate the backfill, whose numeric columns were loaded as strings."""
    return with_rejection_reason(Layers(spark, data_dir, BACKFILL).clean)


def rejected_orders_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined events, emit the valid ones as changes and leave the rest quarantined."""
    quarantine = Warehouse.scratch(spark).rejected
    quarantine.replace(build_quarantine_rows(Layers(spark, data_dir).clean))
    recovered = Table(spark, new_scratch_path(spark, "recovered"))
    replay_quarantine(quarantine, recovered)
    combined_df = recovered.read().unionByName(
        quarantine.read(), allowMissingColumns=True
    )
    return combined_df.select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "invoice_timestamp",
        "original_reason",
        F.col("rejection_reason").alias("remaining_reason"),
        LINE_KEY,
        "cdc_operation",
    )


def cdc_source_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the CDC stream between write and checkpoint, restart it and count rows per batch."""
    cdc_table = change_table(spark, new_scratch_path(spark, "changes"))
    cdc_table.append(build_order_changes(stream_tables(spark, data_dir, EVENTS)))
    all_changes_df = build_order_changes(
        stream_tables(spark, data_dir, EVENTS, NEW_EVENTS)
    )
    fail_before_recording_progress(cdc_table, all_changes_df)
    return (
        with_natural_key(cdc_table.append(all_changes_df).read())
        .groupBy("cdc_sequence_batch_id")
        .agg(
            *outcome_counts("upsert_rows", "delete_rows"),
            F.count_distinct(LINE_KEY).alias("key_count"),
        )
    )
