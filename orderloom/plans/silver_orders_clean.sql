-- uses: clean_inputs
SELECT * EXCLUDE (origin, file_name) FROM clean_inputs WHERE origin = 'history'
