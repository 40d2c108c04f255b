-- uses: input_changes
WITH dated AS (
    SELECT *, date_trunc('month', cdc_sequence_ts)::DATE AS change_month
    FROM input_changes
    WHERE origin = 'history'
),
months AS (SELECT change_month AS replay_month, count(*) AS change_count FROM dated GROUP BY ALL),
states AS (
    SELECT
        replay_month, change_count, order_line_key,
        arg_max(cdc_operation, step) = 'UPSERT' AS is_live,
        arg_max(line_amount, step) AS amount
    FROM months
    JOIN dated ON change_month <= replay_month
    GROUP BY ALL
)
SELECT
    replay_month,
    change_count,
    count(*) FILTER (is_live) AS live_lines,
    count(*) FILTER (NOT is_live) AS deleted_keys,
    round(sum(if(is_live, amount, 0)), 2) AS live_amount
FROM states
GROUP BY ALL
