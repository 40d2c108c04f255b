-- uses: silver_orders_latest
WITH members AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM silver_orders_latest
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS month_offset,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS retention,
    round(sum(line_amount), 2) AS gross_sales_amount
FROM silver_orders_latest
JOIN members USING (customer_id)
GROUP BY cohort_month, month_offset, cohort_size
