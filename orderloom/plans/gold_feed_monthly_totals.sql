-- uses: gold_daily_sales, gold_change_feed
WITH signed AS (
    SELECT *, if(change_type IN ('delete', 'update_preimage'), -1, 1) AS sign
    FROM (FROM gold_daily_sales UNION ALL BY NAME FROM gold_change_feed)
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    country,
    sum(sign * order_lines_count)::BIGINT AS order_lines_count,
    sum(sign * units_sold)::BIGINT AS units_sold,
    round(sum(sign * gross_sales_amount), 2) AS gross_sales_amount,
    round(sum(if(change_type IS NULL, 0, sign * gross_sales_amount)), 2) AS gross_sales_change
FROM signed
GROUP BY ALL
