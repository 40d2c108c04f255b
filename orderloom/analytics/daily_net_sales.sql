-- uses: gold_daily_sales, credit_note_lines
WITH credits AS (
    SELECT order_date, country, count(*) AS lines, round(sum(abs(line_amount)), 2) AS amount
    FROM credit_note_lines
    WHERE country <> ''
    GROUP BY ALL
)
SELECT
    order_date,
    country,
    coalesce(gold.gross_sales_amount, 0) AS gross_sales_amount,
    coalesce(lines, 0) AS credit_lines,
    coalesce(amount, 0) AS returned_amount,
    round(coalesce(gold.gross_sales_amount, 0) - returned_amount, 2) AS net_sales_amount
FROM gold_daily_sales AS gold
FULL JOIN credits USING (order_date, country)
