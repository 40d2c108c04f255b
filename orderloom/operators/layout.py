"""Cluster rows before writing to enable data skipping on read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import to_column_exprs, quoted
from orderloom.operators.compact import shuffle_compact


def cluster_by_range(
    df: DataFrame,
    columns: Sequence[str],
    generated_exprs: Mapping[str, str] | None = None,
    files: int | None = None,
    usual: Mapping[str, str] | None = None,
) -> DataFrame:
    """Range-partition ``df`` by ``columns`` and sort within each partition.

    The input partition ID breaks ties, so a skewed value spans adjacent files instead of
    overloading one task. If ``files`` is omitted, adaptive query execution chooses the file count
    from the data size. Spark cannot sort streams, so they are only range-partitioned, which is
    enough for file skipping.

    ``generated_exprs`` maps derived columns, such as a hash, to their SQL. They are computed after
    repartitioning, so they are neither sampled nor shuffled. ``usual`` holds the default value
    expressions for ``shuffle_compact`` and only affects shuffle size.
    """

    def sort_partitions(packed: DataFrame) -> DataFrame:
        return packed if packed.isStreaming else packed.sortWithinPartitions(*columns)

    def repartition_and_sort(packed: DataFrame) -> DataFrame:
        count_args = [files] if files else []
        range_keys = [*columns, F.spark_partition_id()]
        # Sorting before the shuffle puts similar rows together, which improves compression.
        return sort_partitions(
            sort_partitions(packed).repartitionByRange(*count_args, *range_keys)
        )

    generated_exprs = generated_exprs or {}
    output_cols = dict.fromkeys([*df.columns, *generated_exprs])
    if columns:
        projected = df.drop(*(name for name in generated_exprs if name not in columns))
        df = shuffle_compact(projected, repartition_and_sort, columns, usual or {})
    return df.withColumns(to_column_exprs(generated_exprs)).select(
        *map(quoted, output_cols)
    )
