"""Clean raw order events. Unparseable values become null instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import to_column_exprs
from orderloom.functions.parsing import (
    parse,
    parse_extended_double,
    parse_month_first_time,
)
from orderloom.functions.times import to_utc_ntz
from orderloom.orders.schema import EVENT_TYPES, RAW_COLUMNS

# Raw columns that are renamed in the clean layer.
COLUMN_RENAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "product_description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date_raw",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
    "_rescued_data": "rescued_data",
}

# Free text is trimmed; categorical values are trimmed and lowercased. Identifiers are unchanged.
FREE_TEXT_COLUMNS = ("Description", "Country", "promo_code")
CATEGORICAL_COLUMNS = ("order_status", "event_source")

# Invoice number prefix that identifies a credit note.
CREDIT_NOTE_PREFIX = "C"

# Clean columns that are cheap to recompute from other columns.
DERIVED_FIELDS = {
    "order_date": "date(invoice_timestamp)",
    "has_rescued_data": "rescued_data IS NOT NULL",
    "is_return": f"startswith(invoice_no, '{CREDIT_NOTE_PREFIX}') OR quantity < 0",
    "line_amount": "round(quantity * unit_price, 2)",
}

# The invoice timestamp format used by most source systems.
DEFAULT_FORMAT_SQL = {
    "invoice_date_raw": "date_format(invoice_timestamp, 'M/d/y H:mm')"
}


def is_credit_note() -> Column:
    """Check whether a clean row belongs to a credit note rather than an invoice."""
    return F.col("invoice_no").startswith(CREDIT_NOTE_PREFIX)


def cast_events(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the raw columns cast to ``EVENT_TYPES``.

    Accepts any castable input type, including strings. Timezone-aware timestamps become UTC.
    """
    source_types = dict(raw_df.dtypes)
    if missing := [name for name in RAW_COLUMNS if name not in source_types]:
        raise ValueError(f"the raw events lack the columns {', '.join(missing)}")
    return raw_df.select(
        *keep, *(_cast_column(c, source_types[c]).alias(c) for c in RAW_COLUMNS)
    )


def clean_events(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one clean row per ``cast_events`` row, with the ``keep`` columns first."""
    columns = [
        _standardize_column(name).alias(COLUMN_RENAMES.get(name, name))
        for name in RAW_COLUMNS
    ]
    invoice_ts = parse_month_first_time(F.col("InvoiceDate")).alias("invoice_timestamp")
    return with_derived_fields(
        cast_events(raw_df, keep).select(*keep, *columns, invoice_ts)
    )


def with_derived_fields(rows: DataFrame) -> DataFrame:
    """Add or recompute the ``DERIVED_FIELDS`` columns."""
    return rows.withColumns(to_column_exprs(DERIVED_FIELDS))


def _standardize_column(name: str) -> Column:
    if name in CATEGORICAL_COLUMNS:
        return F.lower(F.trim(name))
    return F.trim(name) if name in FREE_TEXT_COLUMNS else F.col(name)


def _cast_column(name: str, source_type: str) -> Column:
    column = F.col(name)
    target_type = EVENT_TYPES.get(name, "string")
    if source_type == target_type:
        return column
    if source_type != "string":
        return (to_utc_ntz(column) if source_type == "timestamp" else column).try_cast(
            target_type
        )
    return (
        parse_extended_double(column)
        if target_type == "double"
        else parse(column, target_type)
    )
