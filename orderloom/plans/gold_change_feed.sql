-- uses: gold_daily_sales, gold_incremental_refresh
WITH differences AS (
    SELECT *, false AS is_new FROM (FROM gold_daily_sales EXCEPT FROM gold_incremental_refresh)
    UNION ALL
    SELECT *, true FROM (FROM gold_incremental_refresh EXCEPT FROM gold_daily_sales)
)
SELECT * EXCLUDE (is_new), CASE count(*) OVER (PARTITION BY order_date, country)
    WHEN 1 THEN if(is_new, 'insert', 'delete')
    ELSE if(is_new, 'update_postimage', 'update_preimage')
END AS change_type
FROM differences
