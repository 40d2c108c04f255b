-- uses: silver_orders_latest
SELECT
    invoice_no,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS units_sold,
    round(sum(line_amount), 2) AS invoice_amount,
    min(invoice_timestamp) AS first_invoice_ts,
    if(count(DISTINCT customer_id) = 1, max(customer_id), NULL) AS customer_id,
    if(count(DISTINCT nullif(country, '')) = 1, max(country), NULL) AS country,
    greatest(
        count(DISTINCT customer_id), count(DISTINCT nullif(country, '')), count(DISTINCT order_date)
    ) = 1 AS is_consistent
FROM silver_orders_latest
GROUP BY invoice_no
