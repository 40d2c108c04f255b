-- uses: silver_orders_cdc_source
SELECT
    invoice_no, stock_code, customer_id, invoice_timestamp, quantity, unit_price, order_status,
    event_source, promo_code,
    count(*) AS copy_count,
    count(DISTINCT ingest_batch_id) AS batch_count,
    min(ingest_ts) AS first_ingest_ts,
    max(ingest_ts) AS last_ingest_ts,
    count(DISTINCT [product_description, country]) > 1 AS copies_disagree
FROM silver_orders_cdc_source
GROUP BY ALL
HAVING copy_count > 1
