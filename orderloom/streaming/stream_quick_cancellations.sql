-- uses: silver_orders_cdc_source
SELECT
    order_line_key,
    deletion.cdc_sequence_ts AS deleted_at,
    upsert.cdc_sequence_ts AS upserted_at,
    upsert.line_amount
FROM silver_orders_cdc_source AS deletion
JOIN silver_orders_cdc_source AS upsert USING (order_line_key)
WHERE deletion.cdc_operation = 'DELETE' AND upsert.cdc_operation = 'UPSERT'
    AND upserted_at BETWEEN deleted_at - INTERVAL 1 HOUR AND deleted_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_line_key, deleted_at ORDER BY upserted_at DESC, upsert.line_amount DESC
)
