-- uses: silver_orders_latest, credit_note_lines
WITH last_of_each_moment AS (
    SELECT * FROM silver_orders_latest
    QUALIFY invoice_no = max(invoice_no)
        OVER (PARTITION BY customer_id, stock_code, invoice_timestamp)
)
SELECT
    credit.order_line_key AS return_key,
    abs(credit.quantity::BIGINT) AS returned_units,
    sale.order_line_key AS sale_key,
    sale.quantity::BIGINT AS sold_units,
    (credit.order_date - sale.order_date)::INT AS days_to_return
FROM credit_note_lines AS credit
ASOF LEFT JOIN last_of_each_moment AS sale
    ON sale.customer_id = credit.customer_id AND sale.stock_code = credit.stock_code
    AND sale.invoice_timestamp <= credit.invoice_timestamp
