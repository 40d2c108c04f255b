-- uses: silver_orders_clean, silver_orders_rejected, silver_orders_final
-- uses: silver_orders_cdc_source, silver_orders_latest, gold_daily_sales
WITH tagged AS (
    SELECT order_date, 'clean' AS tag, 1 AS weight FROM silver_orders_clean
    UNION ALL SELECT order_date, 'rejected', 1 FROM silver_orders_rejected
    UNION ALL SELECT order_date, 'final', 1 FROM silver_orders_final
    UNION ALL SELECT order_date, cdc_operation, 1 FROM silver_orders_cdc_source
    UNION ALL SELECT order_date, if(country <> '', 'placed', 'unplaced'), 1
        FROM silver_orders_latest
    UNION ALL SELECT order_date, 'gold', order_lines_count FROM gold_daily_sales
)
SELECT
    order_date,
    count(*) FILTER (tag = 'clean') AS clean_rows,
    count(*) FILTER (tag = 'rejected') AS rejected_rows,
    count(*) FILTER (tag IN ('UPSERT', 'DELETE')) - count(*) FILTER (tag = 'final')
        AS duplicate_rows,
    count(*) FILTER (tag = 'final') AS final_rows,
    count(*) FILTER (tag = 'UPSERT') AS upsert_rows,
    count(*) FILTER (tag = 'DELETE') AS delete_rows,
    count(*) FILTER (tag IN ('placed', 'unplaced')) AS live_lines,
    count(*) FILTER (tag = 'unplaced') AS lines_without_country,
    sum(if(tag = 'gold', weight, 0))::BIGINT AS gold_lines
FROM tagged
GROUP BY order_date
