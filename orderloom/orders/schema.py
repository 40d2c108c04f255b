"""Schema definitions for each layer."""

# Source field names and types of an order event, in their usual order.
EVENT_TYPES = {
    "InvoiceNo": "string",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "int",
    "InvoiceDate": "string",
    "UnitPrice": "double",
    "CustomerID": "bigint",
    "Country": "string",
    "order_status": "string",
    "event_source": "string",
    "ingest_batch_id": "string",
    "ingest_ts": "timestamp_ntz",
    "promo_code": "string",
}

# Raw (bronze) columns: the event fields plus rescued data that did not match the schema.
RAW_COLUMNS = (*EVENT_TYPES, "_rescued_data")

# Column order of the change table and the latest state table.
CHANGE_COLUMNS = (
    "order_line_key",
    "cdc_sequence_ts",
    "cdc_sequence_batch_id",
    "cdc_operation",
    "invoice_no",
    "stock_code",
    "customer_id",
    "product_description",
    "quantity",
    "unit_price",
    "line_amount",
    "invoice_date_raw",
    "invoice_timestamp",
    "order_date",
    "country",
    "order_status",
    "event_source",
    "promo_code",
    "ingest_batch_id",
    "ingest_ts",
    "rescued_data",
    "has_rescued_data",
    "is_return",
)
