-- uses: input_changes, sales_by_scope
WITH changes AS (SELECT * FROM input_changes WHERE origin = 'landing'),
events AS (
    SELECT DISTINCT
        invoice_no, stock_code, customer_id, invoice_timestamp, quantity, unit_price,
        order_status, event_source, promo_code, order_date
    FROM changes
),
judged AS (
    SELECT 'silver_orders_cdc_source' AS table_name, count(*) AS row_count, [
        ('order_line_key_present', 'warn', count(order_line_key)),
        ('cdc_sequence_present', 'warn', count(cdc_sequence_ts)),
        ('valid_cdc_operation', 'warn', count(*) FILTER (cdc_operation IN ('UPSERT', 'DELETE')))
    ] AS rules
    FROM changes
    UNION ALL
    SELECT 'silver_orders_final', count(*), [
        ('order_date_present', 'warn', count(order_date)),
        ('unit_price_non_negative', 'warn', count(*) FILTER (unit_price >= 0)),
        ('quantity_non_zero', 'warn', count(*) FILTER (quantity <> 0))
    ]
    FROM events
    UNION ALL
    SELECT 'gold_daily_sales', count(*), [
        ('order_date_present', 'fail', count(order_date)),
        ('country_present', 'drop', count(*) FILTER (country <> '')),
        ('non_negative_sales', 'warn', count(*) FILTER (gross_sales_amount >= 0))
    ]
    FROM sales_by_scope
    WHERE scope = 'landing only'
)
SELECT
    table_name,
    1 AS update_no,
    rule[1] AS rule_name,
    rule[2] AS action,
    rule[3] AS passed,
    row_count - rule[3] AS failed
FROM (SELECT table_name, row_count, unnest(rules) AS rule FROM judged)
