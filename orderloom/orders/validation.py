"""Validate clean rows, assign rejection reasons and deduplicate events.

The valid-row filter and the rejection reasons are built from the same rules, so every clean row
is either valid or rejected, never both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.dedupe import deduplicate_by_max
from orderloom.orders.cleaning import DERIVED_FIELDS, with_derived_fields

# Maps each rejection reason, in order of precedence, to the condition that a valid row must
# satisfy. A condition that evaluates to null counts as a failure.
VALIDATION_RULES = {
    "rescued_data_present": "NOT has_rescued_data",
    "missing_invoice_no": "trim(invoice_no) != ''",
    "missing_stock_code": "trim(stock_code) != ''",
    "invalid_description": "product_description NOT IN ('', '?')",
    "invalid_invoice_timestamp": "invoice_timestamp IS NOT NULL",
    "invalid_quantity": "quantity != 0",
    "invalid_unit_price": "unit_price >= 0",
}

# Rows that match on these columns are duplicates of the same event.
EVENT_DEDUP_KEY = (
    "invoice_no",
    "stock_code",
    "customer_id",
    "invoice_timestamp",
    "quantity",
    "unit_price",
    "order_status",
    "event_source",
    "promo_code",
)

# Ordering columns for deduplication; greater values are more recent.
INGEST_ORDER_COLUMNS = ("ingest_ts", "ingest_batch_id")


def rejection_reason() -> Column:
    """Return the first rejection reason for a clean row, or null if the row is valid."""
    return F.coalesce(*_rule_failure_reasons())


def all_rejection_reasons() -> Column:
    """Return all rejection reasons for a clean row, comma-separated in order of precedence."""
    return F.concat_ws(",", *_rule_failure_reasons())


def with_rejection_reason(clean: DataFrame) -> DataFrame:
    """Add a ``rejection_reason`` column to the clean rows."""
    return clean.withColumn("rejection_reason", rejection_reason())


def rejected_rows(clean: DataFrame) -> DataFrame:
    """Return the clean rows that fail validation, with their ``rejection_reason``."""
    return with_rejection_reason(_prevent_timestamp_reparse(clean)).dropna(
        subset="rejection_reason"
    )


def filter_valid_rows(clean: DataFrame) -> DataFrame:
    """Return the clean rows that pass all rules, using a plain AND to allow predicate pushdown."""
    return _prevent_timestamp_reparse(clean).filter(
        " AND ".join(VALIDATION_RULES.values())
    )


def distinct_events(valid: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the most recently ingested row for each."""
    deduped_df = deduplicate_by_max(
        valid.drop(*DERIVED_FIELDS), EVENT_DEDUP_KEY, INGEST_ORDER_COLUMNS
    )
    return with_derived_fields(deduped_df)


def _rule_failure_reasons() -> list[Column]:
    """Return one column per rule: its rejection reason if the row fails, otherwise null."""
    return [
        F.expr(f"if({condition}, NULL, '{reason}')")
        for reason, condition in VALIDATION_RULES.items()
    ]


def _prevent_timestamp_reparse(clean: DataFrame) -> DataFrame:
    """Prevent filters from reparsing the invoice timestamp, which is a third of a scan's cost.

    Catalyst inlines a column's expression into any filter that it pushes down, but does not push
    the filter past the generator that produces the column.
    """
    return clean.withColumn(
        "invoice_timestamp", F.expr("explode(array(invoice_timestamp))")
    )
