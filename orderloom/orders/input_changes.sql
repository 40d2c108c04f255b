-- uses: judged_inputs
-- The changes of all inputs. "step" numbers them in change order.
SELECT *, row_number() OVER (
    ORDER BY cdc_sequence_ts, cdc_sequence_batch_id, cdc_operation DESC, quantity, unit_price,
        promo_code NULLS FIRST, event_source NULLS FIRST, product_description,
        country NULLS FIRST, order_status NULLS FIRST, invoice_date_raw
) AS step
FROM (
    SELECT
        origin,
        sha256(concat(invoice_no, '||', stock_code, '||', customer_id)) AS order_line_key,
        coalesce(ingest_ts, invoice_timestamp) AS cdc_sequence_ts,
        coalesce(ingest_batch_id, 'unknown') AS cdc_sequence_batch_id,
        if(is_return OR order_status IN ('cancelled', 'canceled', 'deleted'), 'DELETE', 'UPSERT')
            AS cdc_operation,
        invoice_no, stock_code, customer_id, product_description, quantity, unit_price,
        line_amount, invoice_date_raw, invoice_timestamp, order_date, country, order_status,
        event_source, promo_code, ingest_batch_id, ingest_ts, rescued_data, has_rescued_data,
        is_return
    FROM judged_inputs
    WHERE rejection_reason IS NULL
)
