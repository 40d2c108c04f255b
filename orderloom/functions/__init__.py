"""Column expressions that run in the JVM, independent of the session time zone and ANSI mode."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column_exprs(sql_by_name: Mapping[str, str]) -> dict[str, Column]:
    """Convert named SQL expressions to the column mapping expected by ``withColumns``."""
    return {name: F.expr(sql) for name, sql in sql_by_name.items()}


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL or ``col``."""
    return "`" + name.replace("`", "``") + "`"


def key_hash_sql(key_cols: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash that depends only on the columns' values and types."""
    return f"xxhash64({', '.join(map(quoted, key_cols))})"
