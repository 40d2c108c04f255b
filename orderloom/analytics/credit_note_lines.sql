-- uses: input_changes
SELECT * FROM input_changes
WHERE origin = 'history' AND invoice_no LIKE 'C%'
QUALIFY step = max(step) OVER (PARTITION BY order_line_key)
