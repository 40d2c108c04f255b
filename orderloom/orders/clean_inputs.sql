-- uses: raw_inputs
SELECT
    origin,
    file_name,
    raw.InvoiceNo AS invoice_no,
    raw.StockCode AS stock_code,
    trim(raw.Description, ' ') AS product_description,
    raw.Quantity AS quantity,
    raw.InvoiceDate AS invoice_date_raw,
    raw.UnitPrice AS unit_price,
    raw.CustomerID AS customer_id,
    trim(raw.Country, ' ') AS country,
    lower(trim(raw.order_status, ' ')) AS order_status,
    lower(trim(raw.event_source, ' ')) AS event_source,
    raw.ingest_batch_id,
    raw.ingest_ts,
    trim(raw.promo_code, ' ') AS promo_code,
    raw._rescued_data AS rescued_data,
    CASE WHEN regexp_full_match(raw.InvoiceDate, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
        THEN try_strptime(raw.InvoiceDate, '%m/%d/%Y %H:%M') END AS invoice_timestamp,
    invoice_timestamp::DATE AS order_date,
    raw._rescued_data IS NOT NULL AS has_rescued_data,
    starts_with(raw.InvoiceNo, 'C') OR raw.Quantity < 0 AS is_return,
    coalesce(
        round(TRY_CAST((raw.Quantity * raw.UnitPrice)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
        raw.Quantity * raw.UnitPrice
    ) AS line_amount
FROM raw_inputs AS raw
