-- uses: judged_inputs
SELECT * EXCLUDE (origin, file_name, rejection_reason)
FROM judged_inputs
WHERE origin = 'history' AND rejection_reason IS NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY invoice_no, stock_code, customer_id, invoice_timestamp, quantity, unit_price,
        order_status, event_source, promo_code
    ORDER BY ingest_ts DESC NULLS LAST, ingest_batch_id DESC NULLS LAST,
        product_description DESC, invoice_date_raw DESC, country DESC NULLS LAST
)
