-- uses: landed_records, landed_fields
WITH judged AS (
    SELECT *, regexp_replace(text, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare, CASE
        WHEN name = 'Quantity' THEN
            regexp_full_match(bare, '[+-]?\d+') AND TRY_CAST(bare AS INTEGER) IS NOT NULL
        WHEN name = 'CustomerID' THEN
            regexp_full_match(bare, '[+-]?\d+') AND TRY_CAST(bare AS BIGINT) IS NOT NULL
        WHEN name = 'UnitPrice' THEN
            regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(TRY_CAST(bare AS DOUBLE)), false)
        WHEN name = 'ingest_ts' THEN
            regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            AND TRY_CAST(bare AS TIMESTAMP) IS NOT NULL
        ELSE name IN (
            'InvoiceNo', 'StockCode', 'Description', 'InvoiceDate', 'Country', 'order_status',
            'event_source', 'ingest_batch_id', 'promo_code'
        )
    END AS fits
    FROM landed_fields
),
by_line AS (
    SELECT
        file_name, line_no,
        map_from_entries(list((name, text)) FILTER (fits)) AS text,
        map_from_entries(list((name, bare)) FILTER (fits)) AS bare,
        map_from_entries(list((name, text) ORDER BY place) FILTER (NOT fits)) AS misfits
    FROM judged
    GROUP BY file_name, line_no
)
SELECT
    file_name,
    text['InvoiceNo'] AS InvoiceNo,
    text['StockCode'] AS StockCode,
    text['Description'] AS Description,
    bare['Quantity']::INTEGER AS Quantity,
    text['InvoiceDate'] AS InvoiceDate,
    bare['UnitPrice']::DOUBLE AS UnitPrice,
    bare['CustomerID']::BIGINT AS CustomerID,
    text['Country'] AS Country,
    text['order_status'] AS order_status,
    text['event_source'] AS event_source,
    text['ingest_batch_id'] AS ingest_batch_id,
    bare['ingest_ts']::TIMESTAMP AS ingest_ts,
    text['promo_code'] AS promo_code,
    to_json(if(is_broken, MAP {'_line': line}, misfits))::VARCHAR AS _rescued_data
FROM landed_records
LEFT JOIN by_line USING (file_name, line_no)
