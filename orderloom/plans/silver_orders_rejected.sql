-- uses: judged_inputs
SELECT * EXCLUDE (origin, file_name)
FROM judged_inputs
WHERE origin = 'history' AND rejection_reason IS NOT NULL
