-- uses: gold_daily_sales
WITH totals AS (
    SELECT
        lower(trim(regexp_replace(country, '[\t\p{Zs}]+', ' ', 'g'), ' ')) AS name,
        country,
        sum(order_lines_count)::BIGINT AS order_lines_count,
        sum(units_sold)::BIGINT AS units_sold,
        round(sum(gross_sales_amount), 2) AS gross_sales_amount
    FROM gold_daily_sales
    GROUP BY ALL
),
usual AS (
    SELECT name, first(country ORDER BY order_lines_count DESC, country) AS usual_spelling
    FROM totals
    GROUP BY ALL
)
SELECT * EXCLUDE (name) FROM usual JOIN totals USING (name) WHERE country <> usual_spelling
