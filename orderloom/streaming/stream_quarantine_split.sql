-- uses: judged_inputs
SELECT
    file_name,
    if(rejection_reason IS NULL, 'accepted', 'quarantine') AS destination,
    rejection_reason,
    count(*) AS row_count
FROM judged_inputs
WHERE origin = 'landing'
GROUP BY ALL
