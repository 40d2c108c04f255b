-- uses: sales_by_scope
SELECT * EXCLUDE (scope) FROM sales_by_scope WHERE scope = 'history'
