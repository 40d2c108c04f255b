-- uses: clean_inputs
SELECT *, CASE
    WHEN rescued_data IS NOT NULL THEN 'rescued_data_present'
    WHEN coalesce(trim(invoice_no, ' '), '') = '' THEN 'missing_invoice_no'
    WHEN coalesce(trim(stock_code, ' '), '') = '' THEN 'missing_stock_code'
    WHEN coalesce(product_description, '') IN ('', '?') THEN 'invalid_description'
    WHEN invoice_timestamp IS NULL THEN 'invalid_invoice_timestamp'
    WHEN coalesce(quantity, 0) = 0 THEN 'invalid_quantity'
    WHEN coalesce(unit_price, -1) < 0 THEN 'invalid_unit_price'
END AS rejection_reason
FROM clean_inputs
