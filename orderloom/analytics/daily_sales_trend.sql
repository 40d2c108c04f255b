-- uses: gold_daily_sales
WITH pairs AS (
    SELECT today.order_date, today.country, today.gross_sales_amount,
        today.order_date - earlier.order_date AS age, earlier.gross_sales_amount AS amount
    FROM gold_daily_sales AS today
    JOIN gold_daily_sales AS earlier ON earlier.country = today.country
        AND earlier.order_date BETWEEN today.order_date - 30 AND today.order_date
)
SELECT
    order_date, country, gross_sales_amount,
    round(sum(amount) FILTER (age < 7), 2) AS sales_7d,
    round(sum(amount) FILTER (age < 28), 2) AS sales_28d,
    round(sum(amount) FILTER (age < day(order_date)), 2) AS sales_month_to_date,
    gross_sales_amount / nullif(sum(amount) FILTER (age = 7), 0) AS week_over_week
FROM pairs
GROUP BY order_date, country, gross_sales_amount
