"""Mine frequent itemsets with Spark ML's ``PrefixSpan``.

Each basket is encoded as a sequence of length one, so its sequential patterns are its itemsets.
``PrefixSpan`` extends common prefixes across all tasks and bounds the size of the projected
databases that one task receives. ``FPGrowth`` builds an unbounded tree per task, and a single
large basket causes a stack overflow.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import filter_by_keys
from orderloom.storage.scratch import materialize


def find_frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_baskets: int, min_support: float
) -> DataFrame:
    """Find all itemsets of two or more items that meet both ``min_baskets`` and ``min_support``.

    Returns the sorted ``items``, their ``basket_count`` and ``support``. Infrequent items are
    pruned before baskets are aggregated. This bounds basket size by the number of frequent items,
    which is at most the mean basket size divided by ``min_support``, regardless of data volume.
    """
    basket_items = materialize(df.select(basket_col, item_col).distinct(), "contents")
    row_count, basket_count = basket_items.agg(
        F.count("*"), F.count_distinct(basket_col)
    ).first()
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * basket_count), 1
    )
    frequent_items = (
        basket_items.groupBy(item_col)
        .count()
        .filter(F.col("count") >= min_count)
        .select(item_col)
    )
    baskets = (
        filter_by_keys(basket_items, frequent_items, row_count // min_count, "semi")
        .groupBy(basket_col)
        .agg(F.collect_list(item_col).alias("items"))
        .filter(F.size("items") >= 2)
    )
    return _mine_itemsets(
        materialize(baskets.select("items"), "baskets"), min_count
    ).select(
        F.sort_array("items").alias("items"),
        F.col("freq").alias("basket_count"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


def _mine_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets with two or more ``items`` and a ``freq`` of at least ``min_count``."""
    basket_count, max_basket_size = baskets.agg(
        F.count("*"), F.max(F.size("items"))
    ).first()
    if basket_count < min_count:
        return baskets.limit(0).withColumn("freq", F.lit(0).cast("bigint"))
    # Subtract 0.5 so PrefixSpan's internal rounding cannot shift the threshold.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / basket_count, maxPatternLength=max_basket_size
    )
    # Repartition because file splits are sized for scans, and mining costs far more per byte.
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sequences = baskets.repartition(num_partitions).select(
        F.array("items").alias("sequence")
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    return patterns.select(F.flatten("sequence").alias("items"), "freq").filter(
        F.size("items") >= 2
    )
