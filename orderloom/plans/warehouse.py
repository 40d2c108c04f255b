"""The nine warehouse tables, from raw ingestion to daily sales, and their incremental updates."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from typing import Literal, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.days import collect_distinct_days
from orderloom.operators.dedupe import split_duplicate_candidates
from orderloom.orders.changes import build_order_changes
from orderloom.orders.cleaning import DERIVED_FIELDS, DEFAULT_FORMAT_SQL, clean_events
from orderloom.orders.repair import build_quarantine_rows
from orderloom.orders.rules import EVENT_RULES, SALES_RULES
from orderloom.orders.sales import DAILY_SALES_KEY, daily_sales
from orderloom.orders.validation import (
    EVENT_DEDUP_KEY,
    distinct_events,
    filter_valid_rows,
)
from orderloom.orders.volumes import build_schema_audit, summarise_tables
from orderloom.plans.quarantine import replay_quarantine
from orderloom.session import run_concurrently
from orderloom.storage.feed import ChangeFeed
from orderloom.storage.files import Journal, list_names
from orderloom.storage.listing import CatalogEntry, TableCatalog
from orderloom.storage.partitioned import PartitionedTable
from orderloom.storage.scratch import new_scratch_path, temporary_scratch
from orderloom.storage.table import Table
from orderloom.streaming.bronze import BronzeTable
from orderloom.streaming.order_lines import (
    CUSTOMER_CLUSTER_COLUMNS,
    change_table,
    order_line_state,
)
from orderloom.streaming.state import LatestState
from orderloom.streaming.stream_table import StreamTable

TABLE_DESCRIPTIONS = {
    "bronze_orders_raw": "Each line of each landed file, with what fits no column kept as JSON.",
    "silver_orders_clean": "All order events, renamed, trimmed and typed, with their amounts.",
    "silver_orders_rejected": "The events that cannot be used, each with the reason.",
    "silver_orders_final": "The valid events, with only the most recent delivery of each.",
    "silver_orders_cdc_source": "The valid events as sequenced upserts and deletes of order lines.",
    "silver_orders_latest": "The current values of each order line that is not deleted.",
    "gold_daily_sales": "Orders, customers, units and gross amounts per order date and country.",
    "ops_orders_quality_summary": "The row volumes of the silver tables, as seven metrics.",
    "silver_orders_schema_audit": "The columns of the raw and clean layers, with their row counts.",
}


class Warehouse:
    """The tables under one folder, with their layouts and quality rules. Construction runs no jobs.

    ``history`` is the path of a Parquet table of raw events used to seed bronze. ``location`` is
    where the tables are published for other jobs: either ``folder`` or one of its ancestors.
    ``gold_period`` is the partition granularity at which daily sales are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: str | None = None,
        location: str | None = None,
        gold_period: Literal["month", "day"] = "month",
    ):
        self.spark, self.folder = spark, folder
        self.listing = TableCatalog(spark, location or folder)
        self.bronze = BronzeTable(spark, f"{folder}/bronze_orders_raw", history=history)
        self.clean = Table(spark, f"{folder}/silver_orders_clean")
        self.rejected = Table(spark, f"{folder}/silver_orders_rejected")
        self.final = PartitionedTable(
            spark,
            f"{folder}/silver_orders_final",
            cluster_by=CUSTOMER_CLUSTER_COLUMNS,
            rules=EVENT_RULES,
            generated=DERIVED_FIELDS,
            usual=DEFAULT_FORMAT_SQL,
            day_column="order_date",
        )
        self.changes = change_table(
            spark, f"{folder}/silver_orders_cdc_source", CUSTOMER_CLUSTER_COLUMNS
        )
        self.latest = order_line_state(spark, f"{folder}/silver_orders_latest")
        self.gold = PartitionedTable(
            spark,
            f"{folder}/gold_daily_sales",
            cluster_by=DAILY_SALES_KEY,
            rules=SALES_RULES,
            day_column="order_date",
            period=gold_period,
        )
        self.summary = Table(
            spark,
            f"{folder}/ops_orders_quality_summary",
            cluster_by=("metric_group", "metric_name"),
        )
        self.audit = Table(
            spark,
            f"{folder}/silver_orders_schema_audit",
            cluster_by=("source_layer", "column_name"),
        )
        self.gold_feed = ChangeFeed(self.gold, DAILY_SALES_KEY)
        self.recovered = Table(spark, f"{folder}/recovered_changes")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in a new scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open the warehouse that ``update`` and ``full_refresh`` maintain at ``location``."""
        journal = _open_build_journal(spark, location)
        build = journal.read(journal.last())
        return cls(spark, f"{location}/{build['folder']}", build["history"], location)

    @property
    def tables(self) -> dict[str, Table | StreamTable | LatestState]:
        """All nine tables, keyed by folder name."""
        silver = (self.clean, self.rejected, self.final, self.changes, self.latest)
        tables = (self.bronze, *silver, self.gold, self.summary, self.audit)
        return {table.path.rpartition("/")[2]: table for table in tables}

    def create_views(self) -> None:
        """Register temp views for each table's current snapshot and the daily sales change feed."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)
        self.gold_feed.read().createOrReplaceTempView("gold_daily_sales_changes")

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and current ``row_count`` for all tables in one aggregation."""
        names = F.explode(F.lit(list(self.tables))).alias("table_name")
        zeros_df = self.spark.range(1, numPartitions=1).select(
            names, F.lit(0).alias("rows")
        )
        dfs = [
            table.read().select(F.lit(name), F.lit(1))
            for name, table in self.tables.items()
        ]
        combined_df = reduce(DataFrame.union, dfs, zeros_df)
        return combined_df.groupBy("table_name").agg(F.sum("rows").alias("row_count"))

    def quality_counts(self) -> DataFrame:
        """Return the recorded pass and fail counts of each quality rule, per table and update."""
        count_dfs = [
            table.quality_counts().select(F.lit(name).alias("table_name"), "*")
            for name, table in self.tables.items()
            if table in (self.final, self.changes, self.gold)
        ]
        return reduce(DataFrame.union, count_dfs)

    def update(self, landing: str, add_columns: bool = False) -> Self:
        """Ingest new files from ``landing`` and incrementally update every table.

        Each table tracks its own progress, so after a failure at any point the next run processes
        only the remaining input. ``add_columns`` enables schema evolution: new source columns are
        added to the raw table. Otherwise, the affected rows are rejected for having rescued data.
        """
        self.bronze.ingest(landing, add_columns)
        return self.catch_up()

    def catch_up(self) -> Self:
        """Update all downstream tables from the rows already ingested into bronze."""
        run_concurrently(
            self.spark,
            self._update_latest,
            self._update_clean,
            lambda: self.bronze.feed(self.rejected, self._append_rejected),
            lambda: self.bronze.feed(self.final, self._merge_final),
        )
        return self.refresh()

    def replay_quarantine(self) -> Self:
        """Reprocess repairable rejected events into the order lines and daily sales."""
        replay_quarantine(self.rejected, self.recovered, self.latest)
        return self.refresh()

    def backfill(self, raw_df: DataFrame, name: str) -> Self:
        """Merge a raw event export without overwriting newer data or restoring deleted lines.

        Invalid rows go to ``backfill_quarantine(name)``. The merge is idempotent.
        """
        run_concurrently(
            self.spark,
            lambda: self.backfill_quarantine(name).replace(
                build_quarantine_rows(clean_events(raw_df))
            ),
            lambda: self.latest.merge(build_order_changes(raw_df)),
        )
        return self.refresh()

    def backfill_quarantine(self, name: str) -> Table:
        """Return the quarantine table for the named backfill."""
        return Table(self.spark, f"{self.folder}/backfill_rejected/{name}")

    def backfills(self) -> list[str]:
        """List the names of backfills that have a quarantine table."""
        names = sorted(list_names(self.spark, f"{self.folder}/backfill_rejected"))
        return [name for name in names if self.backfill_quarantine(name).version()]

    def take_over(self, previous: Self, keep: Callable[[DataFrame], DataFrame]) -> Self:
        """Populate a new warehouse from the order tables of ``previous``, filtered by ``keep``.

        ``previous`` must be up to date, and ``keep`` must treat all rows of an order line alike.
        Older table versions are not copied. Replays, backfills, tombstones, the ingested file list
        and the daily sales change feed are, so updates and consumers resume where they left off.
        """

        def copy_table(
            target: Table, source: Table, progress: int | None = None
        ) -> None:
            if source.version():
                target.replace(keep(source.read()), progress)

        backfill_jobs = [
            partial(
                copy_table,
                self.backfill_quarantine(name),
                previous.backfill_quarantine(name),
            )
            for name in previous.backfills()
        ]
        # The copied raw rows become run 1, which the copied tables have already processed.
        run_concurrently(
            self.spark,
            partial(
                self.bronze.take_over, previous.bronze, keep(previous.bronze.read())
            ),
            partial(copy_table, self.clean, previous.clean, progress=1),
            partial(copy_table, self.rejected, previous.rejected, progress=1),
            partial(copy_table, self.final, previous.final, progress=1),
            partial(copy_table, self.latest.table, previous.latest.table, progress=1),
            partial(copy_table, self.recovered, previous.recovered),
            partial(self.gold_feed.take_over, previous.gold_feed),
            *backfill_jobs,
        )
        return self.catch_up()

    def refresh(self) -> Self:
        """Refresh daily sales and the summary from the silver tables, then publish all tables."""
        run_concurrently(self.spark, self.refresh_gold, self._refresh_summary)
        self.listing.publish({name: self._entry(name) for name in self.tables})
        return self

    def refresh_gold(self) -> None:
        """Recompute daily sales for days whose latest state changed and publish the change feed."""
        self.latest.refresh(self.gold, daily_sales)
        self.gold_feed.publish()

    def replace_gold(self, sales_df: DataFrame) -> None:
        """Replace daily sales with externally computed results and publish the change feed."""
        self.gold.replace(sales_df)
        self.gold_feed.publish()

    def _update_latest(self) -> None:
        self.latest.follow(
            self.changes.append(build_order_changes(self.bronze.sized().stream()))
        )

    def _update_clean(self) -> None:
        self.bronze.feed(self.clean, self._append_clean)
        self.bronze.feed(self.audit, self._recount_audit)

    def _append_clean(self, raw_df: DataFrame, progress: int) -> None:
        self.clean.append(clean_events(raw_df), progress)

    def _append_rejected(self, raw_df: DataFrame, progress: int) -> None:
        self.rejected.append(build_quarantine_rows(clean_events(raw_df)), progress)

    def _merge_final(self, raw_df: DataFrame, progress: int) -> None:
        """Merge and deduplicate only the days with new rows, as duplicates share an order date."""
        events_df = filter_valid_rows(clean_events(raw_df))
        days = None
        if self.final.version():
            days = collect_distinct_days(events_df, "order_date")
            events_df = events_df.unionByName(self.final.read_days(days))
        with temporary_scratch(self.spark):
            candidates_df, unique_df = split_duplicate_candidates(
                events_df, EVENT_DEDUP_KEY
            )
            self.final.replace_days(
                distinct_events(candidates_df).unionByName(unique_df), days, progress
            )

    def _refresh_summary(self) -> None:
        """Rebuild a stale summary. Progress is the sum of source versions, raised by any update."""
        versioned_tables = (self.clean, self.rejected, self.final, self.latest.table)
        version_sum = sum(table.version() for table in versioned_tables)
        if self.summary.progress() < version_sum:
            tables = (self.clean, self.rejected, self.final, self.changes, self.latest)
            self.summary.replace(
                summarise_tables(*(table.read() for table in tables)), version_sum
            )

    def _entry(self, name: str) -> CatalogEntry:
        table = self.tables[name]
        paths = [
            path.removeprefix(f"{self.listing.location}/") for path in table.paths()
        ]
        return CatalogEntry(
            description=TABLE_DESCRIPTIONS[name],
            clustered_by=[*table.cluster_by],
            paths=paths,
        )

    def _recount_audit(self, _: DataFrame, progress: int) -> None:
        self.audit.replace(
            build_schema_audit(self.bronze.read(), self.clean.read()), progress
        )


def full_refresh(
    spark: SparkSession,
    landing: str,
    location: str,
    history: str | None = None,
    add_columns: bool = False,
) -> Warehouse:
    """Rebuild all tables at ``location`` from the landing folder, discarding previous progress.

    The tables are built in a separate folder and replace the existing ones only once all are
    complete. ``history`` is a Parquet table of raw events used to seed bronze.
    """
    with replacement(spark, location, history) as warehouse:
        return warehouse.update(landing, add_columns)


def update(
    spark: SparkSession,
    landing: str,
    location: str,
    history: str | None = None,
    add_columns: bool = False,
) -> Warehouse:
    """Run the scheduled job: build the tables on the first run, then ingest incrementally.

    ``history`` is recorded on the first run and ignored if passed later. See ``Warehouse.update``
    for ``add_columns``.
    """
    journal = _open_build_journal(spark, location)
    if not journal.last():
        journal.write(1, _create_build_record(history))
    return Warehouse.open(spark, location).update(landing, add_columns)


@contextmanager
def replacement(
    spark: SparkSession, location: str, history: str | None = None
) -> Iterator[Warehouse]:
    """Yield a new warehouse that replaces the one at ``location`` if the block succeeds."""
    journal = _open_build_journal(spark, location)
    build = _create_build_record(history)
    build_number = journal.last() + 1
    yield Warehouse(spark, f"{location}/{build['folder']}", history, location)
    journal.write(build_number, build)


def list_stale_folders(spark: SparkSession, location: str) -> list[str]:
    """List the unused folders of superseded or incomplete warehouse builds at ``location``."""
    folders = {f"{location}/{name}" for name in list_names(spark, location, "tables-*")}
    return sorted(folders - {Warehouse.open(spark, location).folder})


def _open_build_journal(spark: SparkSession, location: str) -> Journal:
    return Journal(spark, f"{location}/builds")


def _create_build_record(history: str | None) -> dict:
    return {"folder": f"tables-{uuid.uuid4().hex}", "history": history}
