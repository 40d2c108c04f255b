-- uses: silver_orders_latest
SELECT
    CASE
        WHEN order_month IS NULL THEN if(country IS NULL, 'total', 'country')
        ELSE if(country IS NULL, 'month', 'month_country')
    END AS grain,
    order_month,
    country,
    count(DISTINCT invoice_no) AS orders_count,
    count(DISTINCT customer_id) AS customers_count,
    count(*) AS order_lines_count,
    sum(quantity)::BIGINT AS units_sold,
    round(sum(line_amount), 2) AS gross_sales_amount
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM silver_orders_latest)
WHERE country <> ''
GROUP BY CUBE (order_month, country)
HAVING count(*) > 0
