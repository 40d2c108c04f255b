-- uses: silver_orders_clean
-- The column names of the raw and the clean layer.
SELECT 'bronze' AS source_layer, name AS column_name
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM order_events) ON COLUMNS(*))
UNION ALL
SELECT 'silver_clean', name
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM silver_orders_clean) ON COLUMNS(*))
