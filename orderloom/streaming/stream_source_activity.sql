-- uses: silver_orders_clean
WITH gaps AS (
    SELECT event_source, ingest_ts, epoch_us(ingest_ts) - lag(epoch_us(ingest_ts))
        OVER (PARTITION BY event_source ORDER BY ingest_ts) AS microseconds
    FROM silver_orders_clean
    WHERE ingest_ts IS NOT NULL AND event_source <> ''
),
silences AS (
    SELECT *, if(microseconds > 43200000000, microseconds // 1000000, NULL) AS silence FROM gaps
)
SELECT
    event_source,
    min(ingest_ts) AS first_ingest_ts,
    max(ingest_ts) AS last_ingest_ts,
    count(*) AS event_count,
    max(silence) AS silence_seconds
FROM (
    SELECT *, count(silence) OVER (PARTITION BY event_source ORDER BY ingest_ts) AS period_no
    FROM silences
)
GROUP BY event_source, period_no
