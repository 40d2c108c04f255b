-- uses: silver_orders_rejected, layer_columns
WITH repaired AS (
    SELECT * REPLACE (
        coalesce(invoice_timestamp, CASE WHEN regexp_full_match(
            invoice_date_raw, '(\d{4}-\d\d-\d\d \d\d|\d\d?/\d\d?/\d{4} \d\d?):\d\d:\d\d'
        ) THEN try_strptime(invoice_date_raw, ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S']) END)
            AS invoice_timestamp,
        CASE
            WHEN rescued_data IS NULL THEN false
            WHEN NOT json_valid(rescued_data) THEN true
            WHEN json_type(rescued_data) <> 'OBJECT' THEN true
            ELSE list_has_any(json_keys(rescued_data), ['_line'] || (
                SELECT list(column_name) FROM layer_columns WHERE source_layer = 'bronze'
            ))
        END AS has_rescued_data
    )
    FROM silver_orders_rejected
)
SELECT
    invoice_no, stock_code, customer_id, invoice_timestamp,
    rejection_reason AS original_reason,
    CASE
        WHEN has_rescued_data THEN 'rescued_data_present'
        WHEN coalesce(trim(invoice_no, ' '), '') = '' THEN 'missing_invoice_no'
        WHEN coalesce(trim(stock_code, ' '), '') = '' THEN 'missing_stock_code'
        WHEN coalesce(product_description, '') IN ('', '?') THEN 'invalid_description'
        WHEN invoice_timestamp IS NULL THEN 'invalid_invoice_timestamp'
        WHEN coalesce(quantity, 0) = 0 THEN 'invalid_quantity'
        WHEN coalesce(unit_price, -1) < 0 THEN 'invalid_unit_price'
    END AS remaining_reason,
    CASE WHEN remaining_reason IS NULL THEN
        sha256(concat(invoice_no, '||', stock_code, '||', customer_id))
    END AS order_line_key,
    CASE WHEN remaining_reason IS NULL THEN
        if(is_return OR order_status IN ('cancelled', 'canceled', 'deleted'), 'DELETE', 'UPSERT')
    END AS cdc_operation
FROM repaired
