-- uses: order_line_history, input_changes
WITH versions AS (
    SELECT *
    FROM order_line_history
    JOIN (SELECT DISTINCT quantity, unit_price, line_amount FROM input_changes)
        USING (quantity, unit_price)
    WHERE country <> ''
),
moves AS (
    SELECT order_date, valid_from AS moved_at, line_amount AS amount FROM versions
    UNION ALL
    SELECT order_date, valid_to, -line_amount FROM versions WHERE NOT is_current
),
by_delay AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        greatest(moved_at::DATE - order_date, 0)::INTEGER AS days_after,
        round(sum(amount), 2) AS net_change
    FROM moves
    GROUP BY ALL
)
SELECT *, round(sum(net_change) OVER so_far, 2) AS reported_amount
FROM by_delay
WHERE net_change <> 0
WINDOW so_far AS (PARTITION BY order_month ORDER BY days_after)
