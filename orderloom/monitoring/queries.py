"""Monitoring report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.monitoring import changes, events, landing, sales
from orderloom.orders.changes import build_line_history
from orderloom.orders.schema import EVENT_TYPES
from orderloom.sources.datasets import LANDING_FILES, NEW_EVENTS, read_tables
from orderloom.sources.layers import Layers


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed column's type from all its values, and count the matches per type."""
    return landing.infer_schema(read_tables(spark, data_dir, LANDING_FILES))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, unknown or reordered columns, malformed lines and duplicate files."""
    return landing.detect_schema_drift(
        read_tables(spark, data_dir, LANDING_FILES), list(EVENT_TYPES)
    )


def rescued_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rescued field's counts, most frequent value and ingest time range."""
    return events.summarize_rescued_fields(Layers(spark, data_dir).raw)


def column_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and distinct values of every raw and clean column."""
    layers = Layers(spark, data_dir)
    return events.profile_column_coverage(layers.raw, layers.clean)


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per source and reason, including those masked by an earlier rule."""
    return events.count_rule_violations(Layers(spark, data_dir).clean)


def ingest_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per ingest batch to identify bad batches."""
    return events.compute_batch_quality(Layers(spark, data_dir).clean)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate events and flag those that differ in fields ignored by deduplication."""
    return events.find_duplicate_events(Layers(spark, data_dir).valid)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per order date across the layers from raw events to daily sales."""
    layers = Layers(spark, data_dir)
    return events.reconcile_layers(layers.clean, layers.lines)


def approx_ingest_lag(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of the invoice-to-ingest lag in seconds, per source and month."""
    return events.estimate_ingest_lag(Layers(spark, data_dir).clean, rank_error)


def latest_merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merge outcome for each order line in the incoming batch."""
    incoming = Layers(spark, data_dir, NEW_EVENTS)
    return changes.summarize_merge_outcomes(
        Layers(spark, data_dir).changes, incoming.changes
    )


def cdc_sequence_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differing changes with the same key and sequence, which only the tiebreaker resolves."""
    return changes.find_sequence_conflicts(Layers(spark, data_dir).changes)


def cdc_out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming changes that are older than the current state, and measure their lag."""
    incoming = Layers(spark, data_dir, NEW_EVENTS)
    return changes.summarize_delivery_timing(
        Layers(spark, data_dir).changes, incoming.changes
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and average duration of each order line status transition."""
    layers = Layers(spark, data_dir)
    return changes.summarize_status_transitions(layers.changes, layers.hot_lines)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the customers, products and order lines that are hot keys in the change stream."""
    return changes.find_hot_keys(Layers(spark, data_dir).changes, min_share)


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales restatements by days since the order date, to show when totals stabilize."""
    layers = Layers(spark, data_dir)
    return sales.compute_restatements(
        build_line_history(layers.changes, layers.hot_lines)
    )


def country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that are reported separately because of country spelling variants."""
    return sales.find_country_spelling_variants(Layers(spark, data_dir).lines)
