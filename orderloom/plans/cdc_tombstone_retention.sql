-- uses: input_changes
WITH forgotten AS (
    SELECT order_line_key FROM input_changes
    WHERE origin = 'history'
    GROUP BY order_line_key
    HAVING arg_max(cdc_operation, step) = 'DELETE' AND max(cdc_sequence_ts) < TIMESTAMP '2025-12-01'
),
marked AS (
    SELECT *, order_line_key IN (FROM forgotten) AS is_forgotten FROM input_changes
)
SELECT
    order_line_key,
    arg_max(cdc_operation, step) = 'UPSERT' AS is_live,
    max(cdc_sequence_ts) AS cdc_sequence_ts,
    bool_or(is_forgotten) AS was_forgotten
FROM marked
WHERE origin = 'delivery' OR (origin = 'history' AND NOT is_forgotten)
GROUP BY order_line_key
