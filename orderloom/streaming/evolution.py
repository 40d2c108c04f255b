"""Schema evolution: infer new columns and their types from landing files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.parsing import fits, fits_without_loss
from orderloom.operators.dedupe import deduplicate_by_max
from orderloom.operators.rescue import (
    INFERRED_TYPES,
    RESCUED_DATA_COLUMN,
    count_type_matches,
    inferred_type,
)


def infer_new_columns(
    records_df: DataFrame, known_columns: Iterable[str]
) -> dict[str, str]:
    """Return the names and types of non-empty columns not in ``known_columns``, in header order.

    Each column gets the first type that represents all its values losslessly, so a single
    ``C1001`` or ``00123`` makes it a string. Two kinds of names go to rescued data instead of
    becoming columns: case variants of another name, and all names in a header that contains a
    number or timestamp. Such a header is really the first data row of a headerless file.
    """
    is_data_row = F.exists(
        "header", lambda name: fits(name, "double") | fits(name, "timestamp_ntz")
    )
    reserved_names = [
        name.lower() for name in ("", RESCUED_DATA_COLUMN, *known_columns)
    ]
    candidates_df = (
        count_type_matches(records_df.filter(~is_data_row), fits_without_loss)
        .withColumn("folded", F.lower("column_name"))
        .filter(~F.col("folded").isin(reserved_names))
    )
    deduplicated_df = deduplicate_by_max(candidates_df, ["folded"], ["value_count"])
    new_columns = sorted(
        deduplicated_df.select("place", "column_name", inferred_type()).collect()
    )
    return {
        name: INFERRED_TYPES.get(type_name, "string")
        for _, name, type_name in new_columns
    }
