"""Queries that publish daily sales, refresh them incrementally and expose their change feed."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.monthly_totals import MonthlyTotals
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.datasets import EVENTS, NEW_EVENTS
from orderloom.sources.layers import Layers
from orderloom.storage.scratch import new_scratch_path
from orderloom.storage.table import Table


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sales of active lines by day and country, enforcing data quality rules."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace_gold(Layers(spark, data_dir).daily_sales)
    return warehouse.gold.read()


def gold_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales rows that the next batch inserts, updates or deletes."""
    warehouse = Warehouse.scratch(spark)
    for source_table in (EVENTS, NEW_EVENTS):
        _ingest_and_refresh(warehouse, data_dir, source_table)
    return warehouse.gold_feed.read(after=1).drop("commit_version")


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh daily sales after a batch, rewriting only the affected days."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), gold_period="day"
    )
    for source_table in (EVENTS, NEW_EVENTS):
        _ingest_and_refresh(warehouse, data_dir, source_table)
    return warehouse.gold.read()


def gold_feed_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly totals per country using only the daily sales change feed."""
    warehouse = Warehouse.scratch(spark)
    totals = MonthlyTotals(
        Table(spark, new_scratch_path(spark, "totals")), warehouse.gold_feed
    )
    for source_table in (EVENTS, NEW_EVENTS):
        _ingest_and_refresh(warehouse, data_dir, source_table)
        totals.catch_up()
    return totals.table.read()


def _ingest_and_refresh(warehouse: Warehouse, data_dir: str, source_table: str) -> None:
    warehouse.latest.merge(Layers(warehouse.spark, data_dir, source_table).changes)
    warehouse.refresh_gold()
