-- uses: input_changes
WITH neighbours AS (
    SELECT
        order_line_key,
        lag(order_status) OVER line AS from_status,
        order_status AS to_status,
        epoch_us(cdc_sequence_ts) - lag(epoch_us(cdc_sequence_ts)) OVER line AS microseconds
    FROM input_changes
    WHERE origin = 'history' AND order_status <> ''
    WINDOW line AS (PARTITION BY order_line_key ORDER BY step)
)
SELECT
    from_status, to_status,
    count(*) AS transition_count,
    count(DISTINCT order_line_key) AS key_count,
    avg(microseconds) / 3.6e9 AS avg_hours
FROM neighbours
WHERE from_status <> to_status
GROUP BY ALL
