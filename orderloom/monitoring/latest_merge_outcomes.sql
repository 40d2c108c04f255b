-- uses: input_changes, silver_orders_latest, latest_incremental_merge
WITH delivered AS (
    SELECT order_line_key AS line, count(*) FILTER (origin = 'delivery') AS change_count,
        bool_or(origin = 'history') AS is_known
    FROM input_changes
    GROUP BY ALL
)
SELECT
    line AS order_line_key,
    change_count,
    CASE
        WHEN was.order_line_key IS NOT NULL AND now.order_line_key IS NOT NULL
            THEN if(was IS NOT DISTINCT FROM now, 'unchanged', 'updated')
        WHEN now.order_line_key IS NOT NULL THEN if(is_known, 'restored', 'inserted')
        WHEN was.order_line_key IS NOT NULL THEN 'deleted'
        ELSE 'absent'
    END AS outcome,
    was.line_amount AS amount_before,
    now.line_amount AS amount_after
FROM delivered
LEFT JOIN silver_orders_latest AS was ON was.order_line_key = line
LEFT JOIN latest_incremental_merge AS now ON now.order_line_key = line
WHERE change_count > 0
