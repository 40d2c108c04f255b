-- uses: silver_orders_latest
WITH products AS (
    SELECT
        stock_code,
        first(product_description ORDER BY frequency DESC, product_description)
            AS product_description,
        list(unit_price ORDER BY unit_price) AS prices,
        count(DISTINCT invoice_no) AS orders_count,
        sum(quantity)::BIGINT AS units_sold,
        round(sum(line_amount), 2) AS gross_sales_amount
    FROM (
        SELECT *, count(*) OVER (PARTITION BY stock_code, product_description) AS frequency
        FROM silver_orders_latest
    )
    GROUP BY stock_code
)
SELECT
    stock_code,
    product_description,
    (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_unit_price,
    orders_count, units_sold, gross_sales_amount,
    sum(gross_sales_amount) OVER (ORDER BY gross_sales_amount DESC)
        / nullif(sum(gross_sales_amount) OVER (), 0) AS cumulative_share
FROM products
