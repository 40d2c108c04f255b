-- uses: event_fates
SELECT
    ingest_batch_id,
    count(*) AS clean_rows,
    count(rescued_data) AS rescued_rows,
    count(rejection_reason) AS rejected_rows,
    count(*) FILTER (cdc_operation = 'UPSERT') AS upsert_rows,
    count(*) FILTER (cdc_operation = 'DELETE') AS delete_rows,
    any_value(rejection_reason ORDER BY frequency DESC, rejection_reason) AS top_reason,
    rejected_rows / clean_rows AS rejected_share,
    min(ingest_ts) AS first_ingest_ts,
    max(ingest_ts) AS last_ingest_ts
FROM (
    SELECT *, count(*) OVER (PARTITION BY ingest_batch_id, rejection_reason) AS frequency
    FROM event_fates
)
GROUP BY ingest_batch_id
