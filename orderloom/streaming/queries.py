"""Query entry points that run the streaming jobs on the tables in a data folder.

With two input batches, the job stops after the first and is restarted for the second.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.orders.changes import build_order_changes
from orderloom.sources.datasets import EVENTS, NEW_EVENTS, stream_tables
from orderloom.sources.landing import create_landing_folder
from orderloom.storage.scratch import new_scratch_path
from orderloom.streaming.hourly_sales import HourlySales
from orderloom.streaming.quality_windows import QualityWindows
from orderloom.streaming.quarantine import QuarantineSplit
from orderloom.streaming.quick_cancellations import CancellationAlerts
from orderloom.streaming.source_activity import SourceActivity
from orderloom.streaming.unique_events import UniqueEvents

_TABLES_PER_RUN = ([EVENTS], [EVENTS, NEW_EVENTS])


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly sales per country across two input batches."""
    job = HourlySales(spark, new_scratch_path(spark, "hourly"))
    for tables in _TABLES_PER_RUN:
        job.run(build_order_changes(stream_tables(spark, data_dir, *tables)))
    return job.sales.read()


def stream_orders_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid events across two input batches, emitting each on first arrival."""
    job = UniqueEvents(spark, new_scratch_path(spark, "events"))
    for tables in _TABLES_PER_RUN:
        job.run(stream_tables(spark, data_dir, *tables))
    return job.events.read()


def stream_quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine ingested rows and count them by file, table and rejection reason."""
    job = QuarantineSplit(spark, new_scratch_path(spark, "split"))
    job.run(create_landing_folder(spark, data_dir))
    accepted_df = job.accepted.read().withColumn("destination", F.lit("accepted"))
    quarantined_df = job.quarantine.read().withColumn(
        "destination", F.lit("quarantine")
    )
    return (
        accepted_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("file_name", "destination", "rejection_reason")
        .agg(F.count("*").alias("row_count"))
    )


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, rejections and deletes per source in 24-hour windows with a 6-hour slide."""
    job = QualityWindows(spark, new_scratch_path(spark, "windows"))
    return job.run(stream_tables(spark, data_dir, EVENTS))


def stream_quick_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on order lines that are deleted within an hour of an upsert."""
    job = CancellationAlerts(spark, new_scratch_path(spark, "alerts"))
    return job.run(build_order_changes(stream_tables(spark, data_dir, EVENTS)))


def stream_source_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each source's activity sessions and the gaps of over 12 hours between them."""
    job = SourceActivity(spark, new_scratch_path(spark, "activity"))
    return job.run(stream_tables(spark, data_dir, EVENTS))
