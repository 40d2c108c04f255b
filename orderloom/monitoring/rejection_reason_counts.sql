-- uses: judged_inputs
WITH breaks AS (
    SELECT
        event_source,
        rejection_reason AS first_reason,
        count(*) OVER (PARTITION BY event_source) AS source_rows,
        list_distinct([
            if(rescued_data IS NULL, NULL, 'rescued_data_present'),
            if(trim(invoice_no, ' ') <> '', NULL, 'missing_invoice_no'),
            if(trim(stock_code, ' ') <> '', NULL, 'missing_stock_code'),
            if(product_description NOT IN ('', '?'), NULL, 'invalid_description'),
            if(invoice_timestamp IS NOT NULL, NULL, 'invalid_invoice_timestamp'),
            if(quantity <> 0, NULL, 'invalid_quantity'),
            if(unit_price >= 0, NULL, 'invalid_unit_price')
        ]) AS reasons
    FROM judged_inputs
    WHERE origin = 'history'
)
SELECT
    event_source,
    reason AS rejection_reason,
    count(*) AS breaking_rows,
    count(*) FILTER (reason = first_reason) AS rejected_rows,
    count(*) FILTER (len(reasons) = 1) AS only_reason_rows,
    rejected_rows / any_value(source_rows) AS rejected_share
FROM (SELECT *, unnest(reasons) AS reason FROM breaks)
GROUP BY event_source, reason
