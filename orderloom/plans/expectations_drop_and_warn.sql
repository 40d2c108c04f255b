-- uses: silver_orders_clean
SELECT *, concat_ws(
    ',',
    if(order_date IS NOT NULL, NULL, 'order_date_present'),
    if(unit_price >= 0, NULL, 'unit_price_non_negative'),
    if(quantity <> 0, NULL, 'quantity_non_zero')
) AS warnings
FROM silver_orders_clean
WHERE country <> ''
