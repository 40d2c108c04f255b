-- uses: lines_by_scope
SELECT * EXCLUDE (scope) FROM lines_by_scope WHERE scope = 'backfilled'
