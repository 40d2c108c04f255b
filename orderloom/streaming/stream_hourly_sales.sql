-- uses: latest_incremental_merge
SELECT
    date_trunc('hour', invoice_timestamp) AS sales_hour,
    country,
    count(*) AS order_lines_count,
    sum(quantity)::BIGINT AS units_sold,
    round(sum(line_amount), 2) AS gross_sales_amount
FROM latest_incremental_merge
WHERE country <> ''
GROUP BY ALL
