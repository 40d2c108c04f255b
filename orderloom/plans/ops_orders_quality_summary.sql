-- uses: silver_orders_clean, silver_orders_rejected, silver_orders_final
-- uses: silver_orders_cdc_source, silver_orders_latest
SELECT 'quality' AS metric_group, 'clean_rows' AS metric_name, count(*) AS metric_value
FROM silver_orders_clean
UNION ALL
SELECT 'quality', 'clean_rescued_rows', sum(has_rescued_data::INT)::BIGINT FROM silver_orders_clean
UNION ALL
SELECT 'quality', 'rejected_rows', count(*) FROM silver_orders_rejected
UNION ALL
SELECT 'quality', 'valid_final_rows', count(*) FROM silver_orders_final
UNION ALL
SELECT 'cdc', 'cdc_upsert_rows', sum((cdc_operation = 'UPSERT')::INT)::BIGINT
FROM silver_orders_cdc_source
UNION ALL
SELECT 'cdc', 'cdc_delete_rows', sum((cdc_operation = 'DELETE')::INT)::BIGINT
FROM silver_orders_cdc_source
UNION ALL
SELECT 'latest_state', 'latest_state_rows', count(*) FROM silver_orders_latest
