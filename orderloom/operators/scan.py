"""Skew-tolerant ordered window functions.

A Spark window processes each group in a single task, which does not scale when one key holds a
third of the rows or when there is no partition key. Large groups are therefore range-partitioned
into evenly sized chunks. The windows run within each chunk, and state is carried across chunk
boundaries using per-chunk aggregates. All other groups use a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.operators.skew import HotKeys
from orderloom.storage.scratch import materialize


@dataclass(frozen=True)
class ScanFunction:
    """A window function decomposed into within-chunk and cross-chunk steps.

    Attributes:
        inside: applies the function over a window of ordered rows.
        summary: builds the per-chunk aggregate from the ordering column.
        carry: computes a chunk's carry-in from the summary column and a window over chunks.
        combine: merges the within-chunk value and the carry-in into the final result.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def running_total(col_name: str) -> ScanFunction:
    """Compute the cumulative sum of a non-null column, up to and including the current row."""
    return ScanFunction(
        inside=lambda window: F.sum(col_name).over(_frame_up_to(window, 0)),
        summary=lambda sort_key: F.sum(col_name),
        carry=lambda summary, window: F.sum(summary).over(_frame_up_to(window, -1)),
        combine=lambda partial, carry_in: partial + F.coalesce(carry_in, F.lit(0)),
    )


def group_total(col_name: str) -> ScanFunction:
    """Sum a column over the entire group."""
    return ScanFunction(
        inside=lambda window: F.sum(col_name).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(col_name),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda partial, carry_in: carry_in,
    )


def last_non_null(col_name: str) -> ScanFunction:
    """Get the last non-null value of a column, up to and including the current row."""
    return ScanFunction(
        inside=lambda window: F.last(col_name, ignorenulls=True).over(
            _frame_up_to(window, 0)
        ),
        summary=lambda sort_key: F.max_by(
            col_name, F.when(F.isnotnull(col_name), sort_key)
        ),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _frame_up_to(window, -1)
        ),
    )


def lag_value(col_name: str) -> ScanFunction:
    """Get the previous row's value of a non-null column, or null for the group's first row."""
    return ScanFunction(
        inside=lambda window: F.lag(col_name).over(window),
        summary=lambda sort_key: F.max_by(col_name, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
    )


def lead_value(col_name: str) -> ScanFunction:
    """Get the next row's value of a non-null column, or null for the group's last row."""
    return ScanFunction(
        inside=lambda window: F.lead(col_name).over(window),
        summary=lambda sort_key: F.min_by(col_name, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, ScanFunction],
    merge_ties: Callable[[DataFrame], DataFrame] = lambda df: df,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the window ``columns``, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within each group once ``merge_ties`` has run. ``merge_ties``
    aggregates by the key and ordering columns and shares the window's shuffle. ``df`` is scanned
    one extra time if there are hot keys, and once to detect them unless ``hot`` is provided.
    """
    if not keys:
        return _scan_in_chunks(merge_ties(df), keys, order_by, columns)
    hot = HotKeys.of(df, keys) if hot is None else hot
    window = Window.partitionBy(*keys).orderBy(*order_by)
    non_skewed_df = merge_ties(
        df.filter(~hot.include(keys)).repartition(*keys)
    ).withColumns({name: scan_fn.inside(window) for name, scan_fn in columns.items()})
    if not hot:
        return non_skewed_df
    skewed_df = merge_ties(df.filter(hot.include(keys)))
    return non_skewed_df.unionByName(
        _scan_in_chunks(skewed_df, keys, order_by, columns)
    )


def _scan_in_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, ScanFunction],
) -> DataFrame:
    # Range boundaries are randomly sampled, so materialize to give every reader the same chunks.
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    chunked_df = materialize(
        partitioned_df.withColumn("_piece", F.spark_partition_id()), "scan"
    )
    chunked_df = chunked_df.withColumn("_group", F.struct(*keys) if keys else F.lit(0))

    sort_key = F.struct(*order_by)
    summary_df = chunked_df.groupBy("_group", "_piece").agg(
        *(scan_fn.summary(sort_key).alias(name) for name, scan_fn in columns.items())
    )
    cross_chunk_window = Window.partitionBy("_group").orderBy("_piece")
    carry_df = summary_df.withColumns(
        {
            f"_carried_{name}": scan_fn.carry(name, cross_chunk_window)
            for name, scan_fn in columns.items()
        }
    ).drop(*columns)
    chunk_window = Window.partitionBy(*keys, "_piece").orderBy(*order_by)
    result_cols = {
        name: scan_fn.combine(scan_fn.inside(chunk_window), F.col(f"_carried_{name}"))
        for name, scan_fn in columns.items()
    }
    # Safe to broadcast: chunks are ranges, so there are at most (chunks + hot keys) summary rows.
    joined_df = chunked_df.join(F.broadcast(carry_df), ["_group", "_piece"])
    return joined_df.withColumns(result_cols).drop(*carry_df.columns)


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _frame_up_to(window, Window.unboundedFollowing)
