"""Helpers for sets of ISO date strings, used to refresh aggregates by calendar day."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_on_days(column: str, days: Collection[str] | None) -> Column:
    """Check whether a date or timestamp column falls on one of ``days``; ``None`` matches all."""
    if not days:
        return F.lit(days is None)
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    # Only the direct comparison enables file skipping on a timestamp column.
    return F.expr(
        f"{column} >= DATE '{min(days)}' AND to_date({column}) IN ({date_literals})"
    )


def collect_distinct_days(df: DataFrame, column: Column | str) -> set[str]:
    """Collect a date or timestamp column's distinct days. The date range bounds the result size."""
    days = df.select(F.to_date(column).alias("day")).dropna().distinct()
    return {day for (day,) in days.selectExpr("string(day)").collect()}
