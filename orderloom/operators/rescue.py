"""Infer column types and cast CSV records, rescuing data that does not match the schema.

A *record* is a row with its file's ``header`` names, the raw ``line`` and the parsed ``fields``.
``fields`` is null if the line is malformed.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import quoted
from orderloom.functions.parsing import fits, parse, parse_without_loss

RESCUED_DATA_COLUMN = "_rescued_data"

# Key in the rescued data JSON that holds the raw text of a malformed line.
RAW_LINE_KEY = "_line"

# Candidate types for schema inference in order of preference, keyed by the name used in reports.
INFERRED_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "boolean": "boolean",
}


def cast_records(
    records: DataFrame,
    column_types: Mapping[str, str],
    keep: Sequence[str] = (),
    inferred: Collection[str] = (),
) -> DataFrame:
    """Cast each record in a batch or streaming DataFrame to a typed row.

    Fields map to columns by exact header name, using the first match for duplicate names. Missing
    and empty fields become null. ``_rescued_data`` is a JSON object of all non-empty fields that
    fail to parse or have no matching column. The types of ``inferred`` columns may be wrong, so
    their fields are only accepted if the conversion is lossless.
    """
    # Use numbered temporary columns, since header names may collide with the record's columns.
    temp_cols = {name: f"_slot_{i}" for i, name in enumerate(column_types)}
    extracted = records.withColumns(
        {
            temp_col: _get_field(F.col("header"), F.col("fields"), name)
            for name, temp_col in temp_cols.items()
        }
    )
    typed_cols = []
    for name, temp_col in temp_cols.items():
        parse_fn = parse_without_loss if name in inferred else parse
        # Avoid nullif: each call adds its own projection, which is too costly for wide schemas.
        raw_value = F.expr(f"if({temp_col} = '', NULL, {temp_col})")
        typed_cols.append(parse_fn(raw_value, column_types[name]).alias(name))
    # Store the raw record under the one reserved name that a header column cannot have.
    typed = extracted.select(
        *keep,
        *typed_cols,
        F.struct("header", "fields", "line").alias(RESCUED_DATA_COLUMN),
    )

    # Finding fields to rescue is slow, so compare counts first to skip fully parsed records.
    non_null_flags = ", ".join(
        ["false", *(f"{quoted(name)} IS NOT NULL" for name in column_types)]
    )
    non_null_count = f"array_size(array_remove(array({non_null_flags}), false))"
    is_fully_parsed = (
        f"array_size(array_remove({RESCUED_DATA_COLUMN}.fields, '')) = {non_null_count}"
    )
    flagged = typed.withColumn(
        RESCUED_DATA_COLUMN,
        F.expr(f"if({is_fully_parsed}, NULL, {RESCUED_DATA_COLUMN})"),
    )
    rescued_json = F.when(
        F.isnotnull(RESCUED_DATA_COLUMN),
        _rescued_data_json(F.col(RESCUED_DATA_COLUMN), column_types),
    )
    return flagged.withColumn(RESCUED_DATA_COLUMN, rescued_json)


def count_type_matches(
    records: DataFrame, matches_type: Callable[[Column, str], Column] = fits
) -> DataFrame:
    """Count non-empty values (``value_count``) and matches per type for each ``column_name``.

    Columns with no values are omitted. ``place`` is the column's mean position in the headers.
    Most values repeat, so they are grouped first and each distinct value is checked once.
    """
    value_counts = (
        records.select("header", F.posexplode("fields").alias("place", "value"))
        .filter("value != '' AND array_position(header, header[place]) = place + 1")
        .groupBy(F.expr("header[place] AS column_name"), "value")
        .agg(F.count("*").alias("count"), F.sum("place").alias("places"))
    )
    match_counts = [
        F.sum(matches_type(F.col("value"), dtype).cast("int") * F.col("count")).alias(
            f"{name}_count"
        )
        for name, dtype in INFERRED_TYPES.items()
    ]
    mean_position = (F.sum("places") / F.sum("count")).alias("place")
    return value_counts.groupBy("column_name").agg(
        F.sum("count").alias("value_count"), *match_counts, mean_position
    )


def inferred_type() -> Column:
    """Return the first type matching all values in ``count_type_matches``, else ``string``."""
    value_count = F.nullif("value_count", F.lit(0))
    candidates = [
        F.when(F.col(f"{name}_count") == value_count, name) for name in INFERRED_TYPES
    ]
    return F.coalesce(*candidates, F.lit("string"))


def _get_field(header: Column, fields: Column, name: Column | str) -> Column:
    """Return the field for the first header entry matching ``name``, or null if there is none."""
    index = F.array_position(header, name).cast("int") - 1
    return F.get(fields, index)


def _rescued_data_json(record: Column, columns: Collection[str]) -> Column:
    """Return unparsed fields as a JSON map of header name to raw value, or null if none."""
    parsed_names = F.array(
        *(F.when(F.isnotnull(quoted(name)), name) for name in columns)
    )
    unparsed_names = F.array_except(record["header"], parsed_names)
    raw_values = F.transform(
        unparsed_names,
        lambda name: _get_field(record["header"], record["fields"], name),
    )
    rescued_fields = F.map_filter(
        F.map_from_arrays(unparsed_names, raw_values), lambda _, value: value != ""
    )
    malformed_line = F.when(
        F.isnull(record["fields"]), F.create_map(F.lit(RAW_LINE_KEY), record["line"])
    )
    return F.nullif(F.to_json(F.coalesce(malformed_line, rescued_fields)), F.lit("{}"))
