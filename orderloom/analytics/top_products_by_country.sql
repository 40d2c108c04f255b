-- uses: silver_orders_latest
WITH products AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month, country, stock_code,
        round(sum(line_amount), 2) AS gross_sales_amount,
        sum(quantity)::BIGINT AS units_sold
    FROM silver_orders_latest
    WHERE country <> ''
    GROUP BY ALL
)
SELECT
    order_month,
    country,
    row_number() OVER (
        PARTITION BY order_month, country ORDER BY gross_sales_amount DESC, stock_code
    )::INT AS sales_rank,
    stock_code, gross_sales_amount, units_sold
FROM products
QUALIFY sales_rank <= 10
