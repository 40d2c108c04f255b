"""Keeping one row of each group of duplicates."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import key_hash_sql
from orderloom.operators.joins import prefilter_by_keys
from orderloom.storage.scratch import materialize


def deduplicate_by_max(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The whole row that is greatest by ``order_by`` for each combination of ``keys``.

    Null keys equal each other, and null loses against any value in ``order_by``. The remaining
    columns settle ties, so the result does not depend on row order. As an aggregate, this
    shrinks a hot group to one row per task before the shuffle.
    """
    rest = [name for name in rows.columns if name not in {*keys, *order_by}]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order_by, *rest)).alias("_best"))
    return best.select(
        *(name if name in keys else f"_best.{name}" for name in rows.columns)
    )


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows that may share their ``keys`` with another, and the rows that surely do not.

    All rows of a key are in the same part, so only the first needs grouping. Nothing but hashes
    is shuffled to tell them apart. ``rows`` are read several times and must not change meanwhile.
    """
    hashed = _normalize_negative_zeros(rows, keys).withColumn(
        "_hash", F.expr(key_hash_sql(keys))
    )
    counts = hashed.groupBy("_hash").count()
    repeated = materialize(counts.filter("count > 1").select("_hash"), "repeated")
    maybe, single = (
        prefilter_by_keys(hashed, repeated, how) for how in ("semi", "anti")
    )
    return maybe.drop("_hash"), single.drop("_hash")


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Pass on each distinct row of a stream once, however late its copies come.

    Streaming deduplication has no partial step, so all copies of a row would meet in one task.
    Each task therefore drops the copies within its own batches before the shuffle.
    """

    def thin_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from copies.aggregate([]).to_batches()

    comparable = _normalize_negative_zeros(stream, stream.columns)
    return comparable.mapInArrow(thin_out, comparable.schema).dropDuplicates()


def _normalize_negative_zeros(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn -0.0 into 0.0 in the named columns, as grouping by them does."""
    doubles = [name for name, kind in rows.dtypes if kind == "double" and name in names]
    return rows.withColumns({name: F.col(name) + 0.0 for name in doubles})
