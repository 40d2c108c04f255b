-- uses: silver_orders_cdc_source
SELECT
    order_line_key, cdc_sequence_ts, cdc_sequence_batch_id,
    count(*) AS change_count,
    count(DISTINCT change) AS variant_count,
    bool_or(cdc_operation = 'UPSERT') AS has_upsert,
    bool_or(cdc_operation = 'DELETE') AS has_delete,
    min(quantity) AS min_quantity,
    max(quantity) AS max_quantity
FROM silver_orders_cdc_source AS change
GROUP BY ALL
HAVING variant_count > 1
