-- uses: bronze_orders_ingest
-- The raw events of all inputs with their final types, tagged by origin.
SELECT 'history' AS origin, * FROM order_events
UNION ALL BY NAME
SELECT 'delivery' AS origin, * FROM new_order_events
UNION ALL BY NAME
SELECT 'backfill' AS origin, * REPLACE (
    TRY_CAST(regexp_extract(Quantity, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INTEGER)
        AS Quantity,
    TRY_CAST(regexp_extract(CustomerID, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS BIGINT)
        AS CustomerID,
    TRY_CAST(regexp_extract(
        UnitPrice,
        '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)[[:space:]]*$',
        1
    ) AS DOUBLE) AS UnitPrice
) FROM order_backfill
UNION ALL BY NAME
SELECT 'landing' AS origin, * FROM bronze_orders_ingest
