"""As-of join: match each row to the latest row of another table at or before its time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.scan import last_non_null, scan_groups
from orderloom.storage.scratch import materialize


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``match``: the latest right row with equal keys at or before each left row's ``time``.

    ``match`` is a struct of the right row's non-key columns, or null. Null keys and times never
    match. Ties on time resolve to the greatest ``tie_break`` value. Columns present on both sides
    must have the same type. The sides are unioned, sorted and scanned, so no row pairs are
    generated and a key may have any number of rows on either side.
    """
    candidates = right.dropna(subset=[*keys, time]).withColumn("_asks", F.lit(False))
    combined = left.withColumn("_asks", F.lit(True)).unionByName(
        candidates, allowMissingColumns=True
    )
    values = F.struct(*(name for name in right.columns if name not in keys))
    combined = materialize(combined, "as-of").withColumn(
        "_offer", F.when(~F.col("_asks"), values)
    )
    scanned = scan_groups(
        combined, keys, [time, "_asks", *tie_break], {"match": last_non_null("_offer")}
    )
    return scanned.filter("_asks").select(*left.columns, "match")
