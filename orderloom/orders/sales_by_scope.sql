-- uses: lines_by_scope
-- Averages are rounded half up in whole numbers, with prices counted in billionths.
WITH sums AS (
    SELECT
        scope, order_date, country,
        count(DISTINCT invoice_no) AS orders,
        count(*) AS lines,
        count(DISTINCT customer_id) AS customers,
        sum(quantity)::BIGINT AS units,
        round(sum(line_amount), 2) AS amount,
        avg(unit_price) AS price,
        sum(TRY_CAST(unit_price * 1e9 AS HUGEINT)) AS billionths,
        count(nullif(promo_code, '')) AS promo_lines,
        max(invoice_timestamp) AS newest
    FROM lines_by_scope
    WHERE country <> ''
    GROUP BY ALL
)
SELECT
    scope, order_date, country,
    orders AS orders_count,
    lines AS order_lines_count,
    customers AS customers_count,
    units AS units_sold,
    amount AS gross_sales_amount,
    if(isfinite(price), ((billionths + 5000000 * lines) // (10000000 * lines)) / 100, price)
        AS avg_unit_price,
    promo_lines AS promo_order_lines_count,
    newest AS latest_invoice_ts,
    coalesce(((TRY_CAST(amount * 200 AS HUGEINT) + orders) // (2 * orders)) / 100, amount)
        AS avg_order_value
FROM sums
