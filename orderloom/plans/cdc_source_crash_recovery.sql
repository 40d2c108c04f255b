-- uses: input_changes
SELECT
    cdc_sequence_batch_id,
    count(*) FILTER (cdc_operation = 'UPSERT') AS upsert_rows,
    count(*) FILTER (cdc_operation = 'DELETE') AS delete_rows,
    count(DISTINCT order_line_key) AS key_count
FROM input_changes
WHERE origin IN ('history', 'delivery')
GROUP BY ALL
