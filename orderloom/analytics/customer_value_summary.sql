-- uses: silver_orders_latest
WITH customers AS (
    SELECT
        customer_id,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        ((SELECT max(order_date) FROM silver_orders_latest) - last_order_date)::INT AS recency_days,
        count(DISTINCT invoice_no) AS orders_count,
        round(sum(line_amount), 2) AS gross_sales_amount
    FROM silver_orders_latest
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
    (1 + 10 * (rank() OVER (ORDER BY gross_sales_amount DESC) - 1) // count(*) OVER ())::INT
        AS spend_decile
FROM customers
