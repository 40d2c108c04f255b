-- uses: input_changes
SELECT * EXCLUDE (origin, step) FROM input_changes WHERE origin = 'history'
