-- uses: silver_orders_clean, layer_columns
WITH cells AS (
    SELECT 'bronze' AS source_layer, name AS column_name, value
    FROM (UNPIVOT (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (if(UnitPrice = 0, 0, UnitPrice) AS UnitPrice) FROM order_events)
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'silver_clean', name, value
    FROM (UNPIVOT (
        SELECT COLUMNS(*)::VARCHAR
        FROM (
            SELECT * REPLACE (if(unit_price = 0, 0, unit_price) AS unit_price)
            FROM silver_orders_clean
        )
    ) ON COLUMNS(*))
)
SELECT
    source_layer,
    column_name,
    (SELECT count(*) FROM order_events) AS row_count,
    (SELECT count(*) FROM order_events) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(DISTINCT value) AS distinct_count
FROM layer_columns
LEFT JOIN cells USING (source_layer, column_name)
GROUP BY source_layer, column_name
