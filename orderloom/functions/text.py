"""Predicates for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(col_name: str) -> Column:
    """Check whether the column contains anything other than spaces (U+0020). Never returns null."""
    return F.col(col_name).isNotNull() & (F.trim(col_name) != "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches; unlike ``$``, a trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")
