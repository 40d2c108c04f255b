-- uses: input_changes
-- The live lines of each selection of changes that some query is about.
WITH scoped AS (
    SELECT 'history' AS scope, * FROM input_changes WHERE origin = 'history'
    UNION ALL
    SELECT 'delivered', * FROM input_changes WHERE origin IN ('history', 'delivery')
    UNION ALL
    SELECT 'backfilled', * FROM input_changes WHERE origin IN ('history', 'backfill')
    UNION ALL
    SELECT 'landed', * FROM input_changes WHERE origin IN ('history', 'landing')
    UNION ALL
    SELECT 'landing only', * FROM input_changes WHERE origin = 'landing'
    UNION ALL
    SELECT 'midyear', * FROM input_changes
    WHERE origin = 'history' AND cdc_sequence_ts < TIMESTAMP '2025-07-01'
),
since_last_delete AS (
    SELECT * EXCLUDE (origin) FROM scoped
    QUALIFY step > max(if(cdc_operation = 'DELETE', step, 0))
        OVER (PARTITION BY scope, order_line_key)
)
-- arg_max passes over nulls.
SELECT scope, order_line_key, arg_max(COLUMNS(* EXCLUDE (scope, order_line_key, step)), step)
FROM since_last_delete
GROUP BY scope, order_line_key
