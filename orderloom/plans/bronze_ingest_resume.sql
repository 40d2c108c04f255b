-- uses: bronze_orders_ingest
SELECT
    file_name,
    if(landed_at < TIMESTAMP '2026-02-15', 1, 2) AS run_no,
    count(*) AS row_count,
    count(_rescued_data) AS rescued_row_count
FROM bronze_orders_ingest
JOIN landing_files USING (file_name)
GROUP BY ALL
