"""Suffix sorting by prefix doubling with discarding (Dementiev et al., 2008).

Suffixes are ranked on their first ``2h`` symbols by sorting pairs of ``h``-symbol ranks: that of
the suffix itself and that of the suffix ``h`` positions ahead. A suffix is dropped from further
iterations once its rank is unique or its prefix reaches the required length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.corpus import stored


def find_tied_suffixes(symbols: DataFrame) -> DataFrame:
    """Return the ``position`` of each suffix that shares its first ``need`` symbols with another.

    ``symbols`` has ``doc_id``, a unique ``position`` that increments by one within a document, and
    the symbol's ``rank``. Equal prefixes must have the same ``need``, and symbols that occur only
    once must already be filtered out. Prefixes never cross document boundaries.
    """
    ranked = symbols.select("doc_id", "position", "need", "rank")
    tied = ranked.select("position").limit(0)
    prefix_length = 1
    while not ranked.isEmpty():
        tied = tied.union(
            ranked.filter(F.col("need") <= prefix_length).select("position")
        )
        # Shorten the last step so the two halves overlap and cover exactly ``need`` symbols.
        offset = F.least(F.lit(prefix_length), F.col("need") - prefix_length)
        first_halves = ranked.filter(offset > 0).withColumns(
            {"offset": offset, "ahead": F.col("position") + offset}
        )
        second_halves = ranked.selectExpr(
            "doc_id", "position AS ahead", "rank AS rank_ahead"
        )
        pairs = first_halves.join(second_halves, ["doc_id", "ahead"]).drop("ahead")
        ranked = rerank(pairs, ["rank", "offset", "rank_ahead"])
        prefix_length *= 2
    return tied


def rerank(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Replace ``key_columns`` with an order-preserving ``rank`` and drop rows with a unique key.

    Rows are range-partitioned by key and ``position``, so even a heavily skewed key is spread
    across many tasks. Keys that span partitions are ranked using the first and last row of each
    partition, and only those boundary rows are broadcast.
    """
    partitioned = df.repartitionByRange(*key_columns, "position").withColumn(
        "piece", F.spark_partition_id()
    )
    window = Window.partitionBy("piece").orderBy(*key_columns)
    key = F.struct(*key_columns)
    prev_key = F.lag(key).over(window)
    next_key = F.lead(key).over(window)
    flagged = partitioned.withColumns(
        {
            "slot": F.shiftleft(F.col("piece").cast("long"), 32)
            + F.rank().over(window),
            "is_tied": key.eqNullSafe(prev_key) | key.eqNullSafe(next_key),
            "at_cut": prev_key.isNull() | next_key.isNull(),
        }
    )
    candidates = stored(flagged.filter("is_tied OR at_cut").drop("piece"), "ranks")
    shared_rank = F.when(F.count("*") > 1, F.min("slot")).alias("shared")
    boundary_ranks = stored(
        candidates.filter("at_cut").groupBy(*key_columns).agg(shared_rank).coalesce(1),
        "cuts",
    )
    return (
        candidates.join(F.broadcast(boundary_ranks), list(key_columns), "left")
        .filter("is_tied OR shared IS NOT NULL")
        .select(
            *df.drop(*key_columns).columns, F.coalesce("shared", "slot").alias("rank")
        )
    )
