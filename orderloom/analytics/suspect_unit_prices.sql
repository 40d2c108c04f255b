-- uses: silver_orders_latest, product_sales_summary
SELECT
    order_line_key, order_date, country, stock_code, quantity, unit_price, median_unit_price,
    quantity * (unit_price - median_unit_price) AS excess_amount
FROM silver_orders_latest
JOIN product_sales_summary USING (stock_code)
WHERE median_unit_price > 0 AND unit_price >= 20 * median_unit_price
