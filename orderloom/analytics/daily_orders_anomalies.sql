-- uses: gold_daily_sales
WITH history AS (
    SELECT today.order_date, today.country, today.orders_count,
        coalesce(earlier.orders_count, 0) AS orders
    FROM (SELECT *, unnest(range(7, 57, 7))::INT AS age FROM gold_daily_sales) AS today
    LEFT JOIN gold_daily_sales AS earlier
        ON earlier.country = today.country AND earlier.order_date = today.order_date - age
    WHERE today.order_date - 56 >= (SELECT min(order_date) FROM gold_daily_sales)
)
SELECT
    order_date, country, orders_count,
    median(orders)::DOUBLE AS expected_orders,
    mad(orders::DOUBLE) AS spread,
    (orders_count - expected_orders) / greatest(spread, 1) AS anomaly_score
FROM history
GROUP BY order_date, country, orders_count
