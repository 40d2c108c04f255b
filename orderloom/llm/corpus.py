"""Shared helpers for corpus operators: document ids, temporary tables and text batch processing."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.functions import quoted
from orderloom.llm.arrays import release_memory, slice_by_bytes
from orderloom.operators.joins import filter_by_keys
from orderloom.session import settings
from orderloom.sources.streams import can_stream
from orderloom.storage.files import exists
from orderloom.storage.scratch import materialize, new_scratch_path, temporary_scratch
from orderloom.storage.shipping import ship_library

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum bytes of text per batch. Bounds task memory unless a single text exceeds it.
BATCH_BYTES = 2**21

_TEMP_TABLE_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 * BATCH_BYTES),
}

ColumnBatch = Mapping[str, Iterable]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any additional named expressions."""
    columns = {
        "doc_id": F.col("doc_id").cast("long"),
        "text": text_or_empty(),
        **extra_cols,
    }
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators whose output is keyed by it.

    Rows with the same id are treated as one document, and the smallest row in column order is
    kept. Rows with a null id cannot be referenced and are dropped. Full rows are shuffled only
    for duplicate ids.
    """
    rows = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    count = duplicate_ids.count()
    if not count:
        return rows
    groups = filter_by_keys(rows, duplicate_ids, count, "semi").groupBy("doc_id")
    deduped = groups.agg(
        F.min(F.struct(*map(quoted, rows.columns))).alias("row")
    ).select("row.*")
    return filter_by_keys(rows, duplicate_ids, count, "anti").unionByName(deduped)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows to shared scratch storage, free their shuffle files and read them back."""
    with settings(rows.sparkSession, _TEMP_TABLE_CONF):
        return materialize(rows, purpose)


def run_and_materialize(
    spark: SparkSession, job: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Run a job, materialize its result and delete its intermediate tables."""
    path = new_scratch_path(spark, purpose)
    with temporary_scratch(spark):
        rows = job()
        with settings(spark, _TEMP_TABLE_CONF):
            rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ensure_parquet_dir(rows: DataFrame) -> str:
    """Return a Parquet directory containing exactly these rows, for use as a streaming source.

    A plain scan of a single directory reuses it; anything else is written to scratch storage.
    """
    spark = rows.sparkSession
    for file in rows.inputFiles()[:1]:
        uri = file.rpartition("/")[0]
        for path in map(unquote, (uri, urlsplit(uri).path)):
            if can_stream(path) and exists(spark, path):
                if rows.sameSemantics(spark.read.schema(rows.schema).parquet(path)):
                    return path
    path = new_scratch_path(spark, "rows")
    with settings(spark, _TEMP_TABLE_CONF):
        rows.write.parquet(path)
    return path


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def bounded_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` documents for model fitting, based on a hash of their ids."""
    sample_key = hash_to_uniform("doc_id")
    fraction = 2 * max_rows / max(docs.count(), 1)
    return (
        docs.where(sample_key < fraction)
        .orderBy(sample_key, *docs.columns)
        .limit(max_rows)
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields named columns, casting them to ``schema``."""
    ship_library(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``text``; an oversized text gets its own batch."""
    return (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], max_bytes)
    )


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply a function to size-limited batches of rows. ``text`` must be non-null."""
    return map_batches(
        rows, lambda batches: map(func, split_text_batches(batches, max_bytes)), schema
    )
