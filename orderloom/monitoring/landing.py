"""Schema reports on landed files, given as rows of ``file_name``, ``landed_at`` and ``content``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.rescue import count_type_matches, inferred_type
from orderloom.operators.skew import join_skewed
from orderloom.sources.landing import file_header, parse_files
from orderloom.storage.scratch import materialize


def infer_schema(files: DataFrame) -> DataFrame:
    """Infer each column's type from all its values, and count the values matching each type."""
    column_names = files.select(
        F.explode(F.array_distinct(file_header())).alias("column_name")
    )
    return (
        column_names.groupBy("column_name")
        .agg(F.count("*").alias("file_count"))
        .join(
            count_type_matches(parse_files(files)).drop("place"), "column_name", "left"
        )
        .fillna(0)
        .withColumn("inferred_type", inferred_type())
    )


def detect_schema_drift(files: DataFrame, expected_header: Sequence[str]) -> DataFrame:
    """Report each file's missing, unknown or reordered columns and its malformed lines.

    For a duplicate file, ``copy_of`` names the earliest file with the same content. Files are
    compared by SHA-256, so their contents are never shuffled.
    """
    digest = F.sha2("content", 256).alias("digest")
    headers = files.select(
        "file_name", "landed_at", digest, file_header().alias("header")
    )
    headers = materialize(headers, "headers")
    originals = headers.groupBy("digest").agg(
        F.min(F.struct("landed_at", "file_name"))["file_name"].alias("original")
    )
    line_counts = (
        parse_files(files)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(F.isnull("fields")).alias("broken_lines"),
        )
    )
    expected = F.lit(list(expected_header))
    unknown_columns = F.filter("header", lambda name: ~F.array_contains(expected, name))
    is_reordered = F.array_intersect("header", expected) != F.array_intersect(
        expected, "header"
    )
    return (
        join_skewed(headers, originals, ["digest"])
        .join(line_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            F.array_join(F.array_except(expected, "header"), ",").alias(
                "missing_columns"
            ),
            F.array_join(unknown_columns, ",").alias("unknown_columns"),
            is_reordered.alias("is_reordered"),
            "data_lines",
            "broken_lines",
            F.nullif("original", "file_name").alias("copy_of"),
        )
    )
