-- uses: gold_daily_sales, silver_orders_latest
-- The true values that approx_active_customers estimates.
SELECT
    today.order_date,
    today.country,
    count(*) AS order_lines_30d,
    count(DISTINCT customer_id) AS customers_30d,
    count(DISTINCT invoice_no) AS orders_30d
FROM gold_daily_sales AS today
JOIN silver_orders_latest AS line ON line.country = today.country
    AND line.order_date BETWEEN today.order_date - 29 AND today.order_date
GROUP BY ALL
