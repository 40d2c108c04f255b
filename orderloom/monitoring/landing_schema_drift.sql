-- uses: landed_lines, landed_records
WITH files AS (
    SELECT
        file_name,
        first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS original,
        coalesce(fields, []) AS names,
        [
            'InvoiceNo', 'StockCode', 'Description', 'Quantity', 'InvoiceDate', 'UnitPrice',
            'CustomerID', 'Country', 'order_status', 'event_source', 'ingest_batch_id',
            'ingest_ts', 'promo_code'
        ] AS expected
    FROM landing_files
    LEFT JOIN (FROM landed_lines WHERE line_no = 1) USING (file_name)
),
placed AS (
    SELECT *, [list_position(names, name) FOR name IN expected IF name IN names] AS places
    FROM files
)
SELECT
    file_name,
    array_to_string([name FOR name IN expected IF name NOT IN names], ',') AS missing_columns,
    array_to_string([name FOR name IN names IF name NOT IN expected], ',') AS unknown_columns,
    places <> list_sort(places) AS is_reordered,
    (SELECT count(*) FROM landed_records WHERE file_name = placed.file_name) AS data_lines,
    (SELECT count(*) FROM landed_records WHERE file_name = placed.file_name AND is_broken)
        AS broken_lines,
    nullif(original, file_name) AS copy_of
FROM placed
