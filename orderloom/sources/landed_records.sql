-- uses: landed_lines
-- The data lines of the landing files, each with the header of its file.
SELECT
    body.*,
    head.fields AS header,
    len(body.fields) <> len(head.fields) OR len(string_split(body.line, '"')) % 2 = 0 AS is_broken
FROM landed_lines AS body
JOIN landed_lines AS head ON head.file_name = body.file_name AND head.line_no = 1
WHERE body.line_no > 1
