-- uses: input_changes
-- A "life" is what lies between two deletes of a key.
WITH lives AS (
    SELECT *, count(*) FILTER (cdc_operation = 'DELETE')
        OVER (PARTITION BY order_line_key ORDER BY step) AS life
    FROM input_changes
    WHERE origin = 'history'
),
steps AS (
    SELECT
        order_line_key, step, cdc_operation, quantity, unit_price, order_date,
        arg_max(country, step) OVER so_far AS country,
        arg_max(order_status, step) OVER so_far AS order_status,
        arg_max(promo_code, step) OVER so_far AS promo_code,
        cdc_sequence_ts AS valid_from
    FROM lives
    WINDOW so_far AS (PARTITION BY order_line_key, life, cdc_operation ORDER BY step)
    QUALIFY step = max(step)
        OVER (PARTITION BY order_line_key, cdc_sequence_ts, cdc_sequence_batch_id)
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY order_line_key ORDER BY step) AS valid_to
    FROM steps
)
SELECT
    order_line_key,
    row_number() OVER (PARTITION BY order_line_key ORDER BY step) AS version_no,
    * EXCLUDE (order_line_key, step, cdc_operation),
    valid_to IS NULL AS is_current
FROM periods
WHERE cdc_operation = 'UPSERT'
