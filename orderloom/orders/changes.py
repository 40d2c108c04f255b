"""Convert order events to CDC upserts and deletes, and derive order line state from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import to_column_exprs
from orderloom.operators.cdc import IS_DELETE, ChangeFlow
from orderloom.operators.skew import HotKeys
from orderloom.orders.cleaning import DERIVED_FIELDS, clean_events, is_credit_note
from orderloom.orders.schema import CHANGE_COLUMNS
from orderloom.orders.validation import filter_valid_rows

LINE_KEY = "order_line_key"
UPSERT, DELETE = "UPSERT", "DELETE"

# Order statuses that delete an order line.
DELETE_STATUSES = ("cancelled", "canceled", "deleted")

# Default batch ID for events without one.
UNKNOWN_BATCH = "unknown"

# The natural key of an order line, and its hash, which serves as the line key.
NATURAL_KEY_SQL = (
    "concat_ws('||', invoice_no, stock_code, ifnull(string(customer_id), ''))"
)
LINE_KEY_SQL = f"sha2({NATURAL_KEY_SQL}, 256)"

# Sequence columns that order the changes to a line.
SEQUENCE_FIELDS = {
    "cdc_sequence_ts": "ifnull(ingest_ts, invoice_timestamp)",
    "cdc_sequence_batch_id": f"ifnull(ingest_batch_id, '{UNKNOWN_BATCH}')",
}

# Columns tracked for each version in the line history.
HISTORY_COLUMNS = (
    "quantity",
    "unit_price",
    "order_date",
    "country",
    "order_status",
    "promo_code",
)


def with_natural_key(rows: DataFrame) -> DataFrame:
    """Replace the hashed line key with the natural key.

    The natural key groups rows identically, is a third as long and is compressible, making
    shuffles by line much cheaper. Spark also skips hashing unless the hashed key is selected.
    """
    return rows.withColumn(LINE_KEY, F.expr(NATURAL_KEY_SQL))


def with_hashed_key(rows: DataFrame) -> DataFrame:
    """Restore the hashed line key, reversing ``with_natural_key``."""
    return rows.withColumn(LINE_KEY, F.sha2(LINE_KEY, 256))


class _OrderLineFlow(ChangeFlow):
    """A change flow that shuffles by natural key and omits derived columns from the shuffle."""

    _IMPLIED = {
        "cdc_operation": f"if({IS_DELETE}, '{DELETE}', '{UPSERT}')",
        **DERIVED_FIELDS,
    }

    def pack(self, rows: DataFrame) -> DataFrame:
        return with_natural_key(super().pack(rows)).drop(*self._IMPLIED)

    def unpack(self, rows: DataFrame) -> DataFrame:
        restored_df = with_hashed_key(rows).withColumns(to_column_exprs(self._IMPLIED))
        return restored_df.selectExpr(*dict.fromkeys([*CHANGE_COLUMNS, *rows.columns]))


# Only the ignore_nulls columns can be null in one change to a line and populated in another.
# Validation guarantees all other columns except customer_id, which is part of the key.
ORDER_LINES = _OrderLineFlow(
    keys=(LINE_KEY,),
    sequence_by=("cdc_sequence_ts", "cdc_sequence_batch_id"),
    delete_when=f"cdc_operation = '{DELETE}'",
    tie_break=(
        "quantity",
        "unit_price",
        "promo_code",
        "event_source",
        "product_description",
        "country",
        "order_status",
        "invoice_date_raw",
    ),
    ignore_nulls=(
        "country",
        "order_status",
        "event_source",
        "promo_code",
        "ingest_batch_id",
        "ingest_ts",
    ),
    mostly_null=("promo_code",),
)


def change_operation() -> Column:
    """Return the CDC operation (upsert or delete) for a valid clean row."""
    is_delete = F.col("is_return") | F.col("order_status").isin(*DELETE_STATUSES)
    return F.when(is_delete, DELETE).otherwise(UPSERT)


def with_change_fields(valid_df: DataFrame) -> DataFrame:
    """Add the CDC key, sequence and operation columns to valid clean rows."""
    return valid_df.withColumns(
        {
            LINE_KEY: F.expr(LINE_KEY_SQL),
            **to_column_exprs(SEQUENCE_FIELDS),
            "cdc_operation": change_operation(),
        }
    )


def to_changes(valid_df: DataFrame) -> DataFrame:
    """Convert each valid clean row to a change record."""
    return with_change_fields(valid_df).selectExpr(*CHANGE_COLUMNS)


def build_order_changes(raw_df: DataFrame) -> DataFrame:
    """Build one change record per valid raw event (batch or streaming), keeping duplicates."""
    return to_changes(filter_valid_rows(clean_events(raw_df)))


def live_lines(changes_df: DataFrame) -> DataFrame:
    """Apply all changes and return the active order lines with their current values."""
    return ORDER_LINES.live(ORDER_LINES.fold(changes_df))


def get_active_lines_before(changes_df: DataFrame, cutoff: str) -> DataFrame:
    """Return the active lines as of ``cutoff`` (exclusive), a timezone-naive ISO date or time."""
    # Implied by the sequence filter, but skipping newer files requires a filter on a stored column.
    ingest_filter = F.isnull("ingest_ts") | (
        F.col("ingest_ts") < F.lit(cutoff).cast("timestamp_ntz")
    )
    return live_lines(changes_df.filter(ingest_filter & is_sequenced_before(cutoff)))


def is_sequenced_before(cutoff: str) -> Column:
    """Check whether a change, or a state row's latest change, is sequenced before ``cutoff``."""
    return F.col("cdc_sequence_ts") < F.lit(cutoff).cast("timestamp_ntz")


def get_active_keys(changes_df: DataFrame) -> DataFrame:
    """Return only the keys of the active lines, which shuffles far less data than full rows."""
    status_df = (
        ORDER_LINES.pack(changes_df)
        .groupBy(LINE_KEY)
        .agg(is_last_change_delete().alias("deleted"))
    )
    return with_hashed_key(status_df.filter("NOT deleted").drop("deleted"))


def is_last_change_delete() -> Column:
    """Return an aggregate that is true if the latest of a line's packed changes is a delete."""
    return F.max(F.struct(*ORDER_LINES.sequence_by, IS_DELETE))[IS_DELETE]


def hot_lines(rows: DataFrame) -> HotKeys:
    """Detect hot order lines, by natural key, in clean rows or change records."""
    return HotKeys.of(with_natural_key(rows), [LINE_KEY])


def build_line_history(
    changes_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build the SCD Type 2 history: every version of each order line with its validity period.

    Pass the result of ``hot_lines`` as ``hot_keys`` to avoid an extra scan of the changes.
    """
    packed_df = ORDER_LINES.pack(changes_df).withColumn(
        "order_date", F.to_date("invoice_timestamp")
    )
    return with_hashed_key(ORDER_LINES.history(packed_df, HISTORY_COLUMNS, hot_keys))


def get_credit_lines(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per credit note line. These are deletes, so never active lines."""
    return ORDER_LINES.last_changes(changes_df.filter(is_credit_note()))
