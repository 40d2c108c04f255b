-- uses: silver_orders_clean, silver_orders_final, silver_orders_cdc_source, gold_daily_sales
WITH counted AS (
    SELECT 'silver_orders_clean' AS dataset, count(*) AS total,
        count(order_date) AS order_date_present,
        count(*) FILTER (unit_price >= 0) AS unit_price_non_negative,
        count(nullif(quantity, 0)) AS quantity_non_zero,
        count(nullif(country, '')) AS country_present
    FROM silver_orders_clean
    UNION ALL BY NAME
    SELECT 'silver_orders_final' AS dataset, count(*) AS total,
        count(order_date) AS order_date_present,
        count(*) FILTER (unit_price >= 0) AS unit_price_non_negative,
        count(nullif(quantity, 0)) AS quantity_non_zero
    FROM silver_orders_final
    UNION ALL BY NAME
    SELECT 'silver_orders_cdc_source' AS dataset, count(*) AS total,
        count(order_line_key) AS order_line_key_present,
        count(cdc_sequence_ts) AS cdc_sequence_present,
        count(*) FILTER (cdc_operation IN ('UPSERT', 'DELETE')) AS valid_cdc_operation
    FROM silver_orders_cdc_source
    UNION ALL BY NAME
    SELECT 'gold_daily_sales' AS dataset, count(*) AS total,
        count(order_date) AS order_date_present,
        count(nullif(country, '')) AS country_present,
        count(*) FILTER (gross_sales_amount >= 0) AS non_negative_sales
    FROM gold_daily_sales
)
SELECT
    dataset,
    rule_name,
    CASE dataset || '.' || rule_name
        WHEN 'gold_daily_sales.order_date_present' THEN 'fail'
        WHEN 'gold_daily_sales.country_present' THEN 'drop'
        ELSE 'warn'
    END AS action,
    passed,
    total - passed AS failed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (dataset, total)) INTO NAME rule_name VALUE passed)
