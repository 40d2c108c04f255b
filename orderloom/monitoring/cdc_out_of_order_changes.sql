-- uses: input_changes
WITH held AS (
    SELECT order_line_key, max(cdc_sequence_ts) AS held_ts,
        arg_max(cdc_sequence_batch_id, step) AS held_batch
    FROM input_changes
    WHERE origin = 'history'
    GROUP BY ALL
),
timed AS (
    SELECT *, CASE
        WHEN held_ts IS NULL THEN 'new_key'
        WHEN (cdc_sequence_ts, cdc_sequence_batch_id) > (held_ts, held_batch) THEN 'newer'
        WHEN (cdc_sequence_ts, cdc_sequence_batch_id) < (held_ts, held_batch) THEN 'stale'
        ELSE 'tied'
    END AS timing
    FROM input_changes
    LEFT JOIN held USING (order_line_key)
    WHERE origin = 'delivery'
)
SELECT
    event_source, cdc_operation, timing,
    count(*) AS change_count,
    count(DISTINCT order_line_key) AS key_count,
    max((epoch_us(held_ts) - epoch_us(cdc_sequence_ts)) // 1000000) FILTER (timing = 'stale')
        AS max_seconds_behind
FROM timed
GROUP BY ALL
