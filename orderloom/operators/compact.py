"""Losslessly encode wide rows to reduce shuffle size.

In Spark's shuffled rows, each string has an offset, a length and padding, all of which compress
poorly. Concatenating many short strings into one makes a row much smaller.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import to_column_exprs, quoted

_SEPARATOR, _NO_TEXT = "\x1f", "\x1e"

ShuffleFn = Callable[[DataFrame], DataFrame]


def shuffle_compact(
    df: DataFrame,
    shuffle_fn: ShuffleFn,
    keys: Collection[str],
    default_exprs: Mapping[str, str],
) -> DataFrame:
    """Return the result of ``shuffle_fn(df)``, using a compact encoding during the shuffle.

    ``shuffle_fn`` must only repartition or sort rows by ``keys``. ``default_exprs`` maps non-key
    columns to SQL that derives their typical value from the remaining columns. Only values that
    differ from that default are shuffled.
    """
    encode_exprs, decode_exprs = {}, {}
    for name, default in default_exprs.items():
        column = quoted(name)
        encode_exprs[name] = f"if({column} <=> ({default}), NULL, struct({column}))"
        decode_exprs[name] = f"nvl2({column}, {column}.{column}, {default})"
    shuffled = _shuffle_with_packed_strings(
        df.withColumns(to_column_exprs(encode_exprs)), shuffle_fn, keys
    )
    return shuffled.withColumns(to_column_exprs(decode_exprs))


def _shuffle_with_packed_strings(
    df: DataFrame, shuffle_fn: ShuffleFn, keys: Collection[str]
) -> DataFrame:
    """Shuffle non-key strings as one string, or as an array if they would not round-trip."""
    string_names = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keys
    ]
    if len(string_names) < 2:
        return shuffle_fn(df)
    string_cols = [F.col(quoted(name)) for name in string_names]
    concatenated = F.concat_ws(" ", *string_cols)
    has_reserved_char = concatenated.contains(_SEPARATOR) | concatenated.contains(
        _NO_TEXT
    )
    encoded = F.concat_ws(
        _SEPARATOR, *(F.ifnull(column, F.lit(_NO_TEXT)) for column in string_cols)
    )
    packed = (
        df.withColumn(
            "_joined",
            F.when(F.is_valid_utf8(concatenated) & ~has_reserved_char, encoded),
        )
        .withColumn("_apart", F.when(F.isnull("_joined"), F.array(*string_cols)))
        .drop(*string_names)
    )
    shuffled = shuffle_fn(packed).withColumn("_joined", F.split("_joined", _SEPARATOR))
    decode_exprs = {
        name: F.ifnull(
            F.nullif(F.get("_joined", i), F.lit(_NO_TEXT)), F.get("_apart", i)
        )
        for i, name in enumerate(string_names)
    }
    return shuffled.withColumns(decode_exprs).select(*map(quoted, df.columns))
