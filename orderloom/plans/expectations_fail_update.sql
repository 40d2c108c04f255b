-- uses: judged_inputs
WITH counts AS (
    SELECT
        count(*) FILTER (origin = 'history' AND rejection_reason IS NULL) AS first_valid,
        count(*) FILTER (rejection_reason IS NULL) AS all_valid,
        count(*) AS all_clean,
        count(*) = count(order_date) AS all_dated
    FROM judged_inputs
    WHERE origin IN ('history', 'delivery')
)
SELECT 1 AS update_no, true AS succeeded, NULL::VARCHAR AS failed_rule, first_valid AS target_rows
FROM counts
UNION ALL
SELECT 2, all_dated, if(all_dated, NULL, 'order_date_present'),
    if(all_dated, all_clean, first_valid)
FROM counts
UNION ALL
SELECT 3, true, NULL, all_valid FROM counts
