"""Compute row-level differences between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changed rows with their ``change_type``. Keys must be unique in each snapshot.

    An ``insert`` or ``delete`` produces one row, and an update produces an ``update_preimage``
    and an ``update_postimage``. Keys and rows are compared as structs, so comparisons are
    null-safe and NaN equals NaN.
    """

    def pack_snapshot(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*after.columns).alias(side)
        )

    def build_change(side: str, change_type: str) -> Column:
        return F.struct(
            F.col(side).alias("row"), F.lit(change_type).alias("change_type")
        )

    changes = (
        F.when(F.isnull("old"), F.array(build_change("new", "insert")))
        .when(F.isnull("new"), F.array(build_change("old", "delete")))
        .otherwise(
            F.array(
                build_change("old", "update_preimage"),
                build_change("new", "update_postimage"),
            )
        )
    )
    return (
        pack_snapshot(before, "old")
        .join(pack_snapshot(after, "new"), "key", "full")
        .filter(~F.equal_null("old", "new"))
        .select(F.inline(changes))
        .select("row.*", "change_type")
    )


def mark_as_inserts(df: DataFrame) -> DataFrame:
    """Mark every row as an ``insert``, as in a diff against an empty table."""
    return df.withColumn("change_type", F.lit("insert"))


def change_sign() -> Column:
    """Return 1 for inserts and update postimages, and -1 for deletes and update preimages."""
    return F.when(F.col("change_type").isin("insert", "update_postimage"), 1).otherwise(
        -1
    )
