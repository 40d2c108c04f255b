"""Incremental exact deduplication of a growing corpus using stateful streaming.

Each run streams the new files in a Parquet directory, logs the digest and locator (file and row)
of every document, and aggregates the log into keyed state in RocksDB. For each digest the state
holds the smallest id, its locator and the row count, and it never expires. A digest match alone
never removes a document: both texts are always fetched by locator and compared in full.

Partial aggregation means that a text with millions of duplicates reaches the state store as one
row per task. Only texts with matching digests are shuffled, and no step uses Python workers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.corpus import stored, text_or_empty
from orderloom.operators.joins import prefilter_by_keys
from orderloom.operators.skew import HotKeys, join_skewed
from orderloom.session import settings
from orderloom.sources.streams import stream_parquet
from orderloom.streaming.stream_table import StreamTable

_LOCATOR_COLUMNS = ["file", "row"]

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition preallocates megabytes of disk space that it may never use.
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    # Matching only the runs that change is several times faster than matching every space.
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as a lowercase hex string."""
    return F.sha2(text, 256)


@dataclass(frozen=True)
class Deduplicator:
    """Finds duplicate texts in the Parquet file or directory ``source``, with state at ``path``.

    Texts are duplicates if they are identical after ``collapse_whitespace``, with null treated as
    the empty string. The row with the smallest ``doc_id`` is kept as the canonical row, even if it
    arrives last. Rows are not merged by id: null ids sort last, and ties are broken by file and
    row position. The source is append-only: files may be added, but not modified or removed.
    """

    spark: SparkSession
    source: str
    path: str
    digest: Callable[[Column], Column] = sha256

    def ingest(self) -> "Deduplicator":
        """Ingest new source files. If a run fails, the next one resumes it."""
        digest = self.digest(collapse_whitespace(text_or_empty())).alias("digest")
        new_docs = stream_parquet(self.spark, self.source)
        log = self._log.append(
            _select_with_locator(new_docs, F.col("doc_id").cast("long"), digest)
        ).stream()
        state = log.groupBy("digest").agg(F.min(_dedup_priority()), F.count("*"))
        with settings(log.sparkSession, _ROCKSDB_STATE_CONF):
            writer = state.writeStream.format("noop").outputMode("update")
            query = writer.trigger(availableNow=True).start(
                checkpointLocation=self._checkpoint
            )
        query.awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for each row. Requires a successful ``ingest``.

        The columns are ``doc_id``, ``keep_id`` (the canonical row's id), ``group_size``, ``kept``,
        ``digest`` and the locator ``file`` and ``row``. Empty input gives an empty result.
        """
        log = self._log.read()
        if log.isEmpty():
            groups = log.withColumns(
                {"keeper": _dedup_priority(), "group_size": F.lit(1).cast("long")}
            )
        else:
            hot_keys = HotKeys.of(log, ["digest"])
            by_digest = stored(
                join_skewed(log, self._state(), ["digest"], hot=hot_keys), "digests"
            )
            groups = _resolve_hash_collisions(
                by_digest, self._collisions(by_digest, hot_keys), hot_keys
            )
        keep_id = F.col("keeper.doc_id").alias("keep_id")
        is_kept = _is_canonical_row().alias("kept")
        return groups.select(
            "doc_id", keep_id, "group_size", is_kept, "digest", *_LOCATOR_COLUMNS
        )

    def kept_rows(self) -> DataFrame:
        """Return the source rows with all their columns, excluding known duplicates."""
        duplicates = stored(
            self.decisions().filter("NOT kept").select(*_LOCATOR_COLUMNS), "copies"
        )
        rows = _select_with_locator(
            self.spark.read.parquet(self.source), F.struct("*").alias("all")
        )
        false_positives = prefilter_by_keys(rows, duplicates).join(
            duplicates, _LOCATOR_COLUMNS, "anti"
        )
        return (
            prefilter_by_keys(rows, duplicates, "anti")
            .unionByName(false_positives)
            .select("all.*")
        )

    @property
    def _log(self) -> StreamTable:
        return StreamTable(self.spark, f"{self.path}/log")

    @property
    def _checkpoint(self) -> str:
        return f"{self.path}/keepers"

    def _state(self) -> DataFrame:
        """Read the keyed state. Spark's state data source names each value after its aggregate."""
        state = self.spark.read.format("statestore").load(self._checkpoint)
        return state.selectExpr(
            "key.digest", "value.min AS keeper", "value.count AS group_size"
        )

    def _collisions(self, by_digest: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Return the rows, with text, that match their canonical row's digest but not its text."""
        matches = by_digest.filter("group_size > 1")
        canonical = self._fetch(matches.filter(_is_canonical_row())).selectExpr(
            "digest", "text AS kept_text"
        )
        pairs = join_skewed(
            self._fetch(matches.filter(~_is_canonical_row())),
            canonical,
            ["digest"],
            hot=hot_keys,
        )
        return stored(pairs.filter("text != kept_text").drop("kept_text"), "collisions")

    def _fetch(self, rows: DataFrame) -> DataFrame:
        keys = rows.select("doc_id", "digest", *_LOCATOR_COLUMNS)
        texts = _select_with_locator(
            self.spark.read.parquet(self.source), F.col("text")
        )
        joined = prefilter_by_keys(texts, keys.select(*_LOCATOR_COLUMNS)).join(
            keys, _LOCATOR_COLUMNS
        )
        return joined.withColumn("text", collapse_whitespace(text_or_empty()))


def _select_with_locator(source_df: DataFrame, *columns: Column) -> DataFrame:
    """Select columns from a file-backed DataFrame, followed by each row's file path and index."""
    metadata = source_df.metadataColumn("_metadata")
    locator = metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    return source_df.select(*columns, *locator)


def _dedup_priority() -> Column:
    """Return the sort key for ranking duplicates; the row with the smallest key is kept."""
    return F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", *_LOCATOR_COLUMNS)


def _is_canonical_row() -> Column:
    return F.expr("file = keeper.file AND row = keeper.row")


def _resolve_hash_collisions(
    by_digest: DataFrame, collisions: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Remove hash collisions from their digest groups and regroup them by full text."""
    if collisions.isEmpty():
        return by_digest
    collision_counts = collisions.groupBy("digest").agg(F.count("*").alias("moved"))
    remaining = by_digest.join(collisions, _LOCATOR_COLUMNS, "anti")
    adjusted = join_skewed(
        remaining, collision_counts, ["digest"], "left", hot_keys
    ).withColumn("group_size", F.expr("group_size - coalesce(moved, 0)"))
    by_text = collisions.groupBy("text").agg(
        F.min(_dedup_priority()).alias("keeper"), F.count("*").alias("group_size")
    )
    regrouped = join_skewed(collisions, by_text, ["text"])
    return adjusted.drop("moved").unionByName(regrouped.drop("text"))
