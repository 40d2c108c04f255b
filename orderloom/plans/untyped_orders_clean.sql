-- uses: judged_inputs
SELECT * EXCLUDE (origin, file_name) FROM judged_inputs WHERE origin = 'backfill'
