"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import key_hash_sql

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 50_000

# Maximum number of hot keys to track. Less frequent keys hold too small a share to stall a stage.
MAX_HOT_KEYS = 10_000

# Number of salt buckets per hot key in a join. Matching right-side rows are replicated per bucket.
SALTS = 1024


@dataclass(frozen=True)
class HotKeys:
    """Hashes of hot keys. They only affect the execution path, never the result."""

    hashes: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Self:
        """Detect the hot keys of ``df`` by sampling only its key columns."""
        min_sample_count = min(50, HOT_KEY_ROWS)
        hashes_df = df.selectExpr(f"{key_hash_sql(keys)} AS hash")
        sample_df = hashes_df.sample(min_sample_count / HOT_KEY_ROWS, seed=0)
        frequent_df = (
            sample_df.groupBy("hash").count().filter(f"count >= {min_sample_count}")
        )
        return cls(
            tuple(
                row.hash
                for row in frequent_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
            )
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate for rows whose ``keys`` columns match a hot key."""
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return F.expr(f"{key_hash_sql(keys)} IN ({hash_literals})" if self else "false")


def join_skewed(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner- or left-join a possibly skewed ``left_df`` to a ``right_df`` with few rows per key.

    Hot-key rows on the left are salted with their input partition ID, which is stable across task
    retries, and matching rows on the right are replicated per salt. Other keys join normally.
    The join keys ``on`` must have the same types on both sides. Unless ``hot`` is provided,
    detecting hot keys takes an extra scan of ``left_df``, so it should be cheap to compute.

    Adaptive query execution (AQE) is not enough here: it only splits a hot key when no aggregate
    shares the join's partitioning, and the right side is usually such an aggregate.
    """
    hot = HotKeys.of(left_df, on) if hot is None else hot
    if not hot:
        return left_df.join(right_df, list(on), how)
    num_salts = F.when(hot.include(on), SALTS).otherwise(1)
    salted_df = left_df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = right_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
