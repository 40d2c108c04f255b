-- uses: judged_inputs
-- The clean rows of order_events, each with either a reason or an operation.
SELECT *, CASE WHEN rejection_reason IS NULL THEN
    if(is_return OR order_status IN ('cancelled', 'canceled', 'deleted'), 'DELETE', 'UPSERT')
END AS cdc_operation
FROM judged_inputs
WHERE origin = 'history'
