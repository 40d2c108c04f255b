-- uses: landed_records
-- The filled fields of the unbroken lines. Of a repeated header name, only the first counts.
SELECT file_name, line_no, place, name, text
FROM (
    SELECT
        file_name, line_no, header,
        unnest(header) AS name, unnest(fields) AS text, generate_subscripts(header, 1) AS place
    FROM landed_records
    WHERE NOT is_broken
)
WHERE text <> '' AND list_position(header, name) = place
