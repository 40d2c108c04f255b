"""Compute exact order statistics without moving a whole table or group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.scan import group_total, running_total, scan_groups


def cumulative_totals_desc(df: DataFrame, value_col: str, weight: Column) -> DataFrame:
    """Return each distinct value's ``weight`` and running total ``top``, by descending value.

    ``value_col`` must be numeric and non-null; NaN sorts highest. ``weight`` must be an aggregate
    expression.
    """
    # Negated NaN still sorts highest, so it needs a separate sort key.
    sort_keys = {"_is_number": ~F.isnan(value_col), "_negated": -F.col(value_col)}
    value_weights = (
        df.groupBy(value_col).agg(weight.alias("weight")).withColumns(sort_keys)
    )
    return scan_groups(
        value_weights, [], list(sort_keys), {"top": running_total("weight")}
    ).drop(*sort_keys)


def quantile_bucket_desc(df: DataFrame, value_col: str, num_buckets: int) -> Column:
    """Assign rows to ``num_buckets`` quantile buckets, with the highest values in bucket 1.

    Tied rows all get the lowest bucket number that any of them falls into.
    """
    ranked = cumulative_totals_desc(df, value_col, F.count("*"))
    bucket = F.expr(f"int(1 + {num_buckets} * (top - weight) div everyone)").alias(
        "part"
    )
    with_total = ranked.withColumn("everyone", df.select(F.count("*")).scalar())
    lower_bounds = sorted(with_total.groupBy(bucket).agg(F.min(value_col)).collect())
    bucket_cases = [
        F.when(F.col(value_col) >= bound, bucket_no)
        for bucket_no, bound in lower_bounds
    ]
    return F.coalesce(*bucket_cases, F.lit(num_buckets))


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` of a non-null column for each group.

    Even-sized groups use the mean of the two middle values. Spark's built-in ``median`` is avoided
    because it holds all distinct values of a group in one task's memory.
    """

    def count_values(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))

    scan_exprs = {"_rank": running_total("_rows"), "_size": group_total("_rows")}
    ranked = scan_groups(df, keys, [value_col], scan_exprs, merge_ties=count_values)
    middle_values = ranked.filter("_size / 2 BETWEEN _rank - _rows AND _rank")
    return middle_values.groupBy(*keys).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def mode_by_group(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent value of ``value_col`` per group, choosing the smallest on ties."""
    value_counts = df.groupBy(*keys, value_col).count()
    mode = F.min(F.struct(-F.col("count"), value_col))[value_col]
    return value_counts.groupBy(*keys).agg(mode.alias(value_col))
