-- uses: silver_orders_latest
SELECT
    coalesce(promo_code, '') AS promo_code,
    count(*) AS order_lines_count,
    count(DISTINCT invoice_no) AS orders_count,
    count(DISTINCT customer_id) AS customers_count,
    count(DISTINCT customer_id) FILTER (order_date = first_date) AS new_customers_count,
    round(sum(line_amount), 2) AS gross_sales_amount,
    gross_sales_amount / orders_count AS avg_order_value
FROM (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM silver_orders_latest
)
GROUP BY 1
