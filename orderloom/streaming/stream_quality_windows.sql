-- uses: event_fates
SELECT
    time_bucket(INTERVAL 6 HOURS, ingest_ts) - to_hours(hours_back) AS window_start,
    event_source,
    count(*) AS clean_rows,
    count(rescued_data) AS rescued_rows,
    count(rejection_reason) AS rejected_rows,
    count(*) FILTER (cdc_operation = 'DELETE') AS delete_rows
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM event_fates)
WHERE ingest_ts IS NOT NULL
GROUP BY ALL
