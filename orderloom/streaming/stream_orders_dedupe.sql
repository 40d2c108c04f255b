-- uses: judged_inputs
SELECT DISTINCT
    invoice_no, stock_code, customer_id, invoice_timestamp, quantity, unit_price, order_status,
    event_source, promo_code, order_date, is_return, line_amount
FROM judged_inputs
WHERE origin IN ('history', 'delivery') AND rejection_reason IS NULL
