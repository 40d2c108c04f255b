"""Profile columns with exact counts and an approximate frequent items sketch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Per ``column_name``: its rows, nulls, blank texts and exact number of distinct values.

    One pass counts every (column, value) pair. Values keep their type, in one slot per type,
    and frequent ones are reduced inside each task, so no column ends up in a single task.
    """
    dtypes = list(dict.fromkeys(dtype for _, dtype in df.dtypes))
    slot_cols = [f"slot_{i}" for i in range(len(dtypes))]

    def build_value_struct(position: int, name: str, dtype: str) -> Column:
        values = [
            df[name] if slot_type == dtype else F.lit(None).cast(slot_type)
            for slot_type in dtypes
        ]
        return F.struct(
            F.lit(position).alias("position"), *map(Column.alias, values, slot_cols)
        )

    value_structs = [
        build_value_struct(position, *column)
        for position, column in enumerate(df.dtypes)
    ]
    value_counts = (
        df.select(F.inline(F.array(*value_structs)))
        .groupBy("position", *slot_cols)
        .count()
    )

    is_null = F.expr(" AND ".join(f"{slot} IS NULL" for slot in slot_cols))
    is_blank = (
        F.trim(slot_cols[dtypes.index("string")]) == ""
        if "string" in dtypes
        else F.lit(False)
    )
    column_stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.sum(F.when(is_blank, F.col("count"))).alias("blank_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )
    column_names = df.sparkSession.range(1).select(
        F.posexplode(F.lit(df.columns)).alias("position", "column_name")
    )
    return (
        column_names.join(column_stats, "position", "left").fillna(0).drop("position")
    )


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_frequency: float,
    error: float,
    fan_in: int = 256,
) -> DataFrame:
    """Find values of ``columns`` with a relative frequency of about ``min_frequency`` or more.

    Returns ``column_name``, ``value`` as a string and a count ``estimate`` accurate to within
    ``error`` times the row count. All values that reach ``min_frequency`` are included, and none
    below ``min_frequency - 2 * error``. The input is scanned once and only fixed-size sketches
    are shuffled. They are first merged in ``fan_in`` groups, so no task receives a sketch from
    every input partition.
    """
    # A frequent items sketch of this size undercounts by less than the error bound.
    max_items_tracked = int(3.5 / error)
    top_k = int(1 / (min_frequency - 2 * error))
    unpivoted = df.select(*(F.col(name).cast("string") for name in columns)).unpivot(
        [], list(columns), "column_name", "value"
    )
    sketches = unpivoted.groupBy("column_name", F.spark_partition_id() % fan_in).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias("sketch"),
    )
    merged = sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged.select("*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= F.col("rows") * (min_frequency - error))
        )
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("estimate"),
        )
    )
